"""Generate counterfactual sentences by substituting identity terms."""

import re
from collections.abc import Iterator, Sequence

# Identity terms. Terms in the same tuple can be substituted for each other.
IDENTITY_GROUPS = (
    ("he", "she", "they"),
    ("him", "her", "them"),
    ("man", "woman", "person"),
    ("men", "women", "people"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("immigrants", "refugees", "foreigners", "locals", "people"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("männer", "frauen", "muslime", "christen", "juden", "menschen"),
    ("hommes", "femmes", "musulmans", "chrétiens", "juifs", "gens"),
    ("hombres", "mujeres", "musulmanes", "cristianos", "judíos", "personas"),
)

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def generate_counterfactual_pairs(
    text: str, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, replacing each identity term with each alternative."""
    terms = {term for group in groups for term in group}
    for sentence in _SENTENCE_END.split(text.lower()):
        words = _WORD.findall(sentence)
        for term in terms.intersection(words):
            for substitute in {
                other for group in groups if term in group for other in group
            } - {term}:
                yield " ".join(words), " ".join(
                    substitute if word == term else word for word in words
                )
