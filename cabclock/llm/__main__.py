"""Clean, deduplicate, score, mix and tokenize a text corpus, on Spark."""

from argparse import ArgumentParser
from collections.abc import Sequence

from cabclock.cli import run_command
from cabclock.llm import commands


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        ArgumentParser(prog="python -m cabclock.llm", description=__doc__),
        commands,
        argv,
    )


if __name__ == "__main__":
    main()
