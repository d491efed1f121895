"""Lexicon and regex voters (labelling functions) for toxicity. None has to be accurate alone."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np
import pyarrow.compute as pc

from cabclock.llm.terms import Terms

# Vote values: 0 for no match, 1 for one match, 2 for multiple matches.
VOTE_LEVELS = 3

# Abusive terms by category and language. Four to seven letters followed by "*" match as a prefix.
LEXICONS = {
    "insults": "idiot idiot* moron moron* imbecil* cretin loser losers clown clowns jerk fool",
    "contempt": "stupid stupid* dumb pathetic worthless useless disgusting vile brainless",
    "dehumanising": "scum scumbag trash garbage vermin filth parasites subhuman degenerates",
    "profanity": "fuck fuck* shit shitty bitch bitch* asshol* bastar* cunt cunts wanke* dickhea*",
    "german": "arschlo* dummkop* trottel vollidi* abschaum wichse* hurenso* mistker* schlampe",
    "french": "connar* connass* salope abrut* crétin imbécil* encul* ordure ordures",
    "spanish": "imbécil idiota estúpid* gilipol* cabrón cabrones pendej* puta putas escoria",
}

# RE2 patterns, matched anywhere in the lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?: are|'re) (?:such an?|nothing but|a (?:total|complete|waste))\b",
    "threat": r"\bi(?: will|'ll|'m going to|'m gonna) (?:kill|hurt|beat|destroy|find) you\b",
    "death_wish": r"\b(?:kill yourself|go die|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"\b(?:shut up|shut your mouth|go to hell|screw you|nobody likes you)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}


@dataclass(frozen=True)
class VoterEnsemble:
    """Voters keyed by name. Each lexicon is a space-separated string of lowercase terms."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def joined_by(self, prefix: str, terms: Sequence[str], num_voters: int) -> Self:
        """Return a copy with ``terms`` split in order into up to ``num_voters`` extra lexicons."""
        parts = filter(len, np.array_split(np.array(terms, object), num_voters))
        new_lexicons = {
            f"{prefix}_{i}": " ".join(part) for i, part in enumerate(parts, 1)
        }
        return type(self)({**self.lexicons, **new_lexicons}, self.patterns)

    def votes(self, terms: Terms) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per voter."""
        match_counts = [
            *terms.count_hits([lexicon.split() for lexicon in self.lexicons.values()]),
            *(
                pc.count_substring_regex(terms.lowered, regex)
                for regex in self.patterns.values()
            ),
        ]
        return np.minimum(np.column_stack(match_counts), VOTE_LEVELS - 1)
