"""Naive reference implementations of the operators, and synthetic text to test them with."""

import random
import re
import string
from collections import Counter, defaultdict

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words from ``alphabet``, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with tokens unique to the seed."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def reference_remove_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[bytes, int]]:
    """Remove previously seen substrings; return each text's kept bytes and removed span count."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result[doc_id] = retained_bytes, len(re.findall(b"x+", removal_mask))
    return result


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles; a shorter non-empty text is one shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def reference_similarity_groups(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, int]]:
    """Return each text's shingle count and its component's minimum id, using all-pairs Jaccard."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parents[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


SENTENCE = random_text(0, 60)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 34 !"),
    (5, SENTENCE),
    (5, SENTENCE),
    (6, SENTENCE),
    (None, SENTENCE),
    (7, random_text(1, 150_000)),
    (8, "x" * 200_000),
    (9, "\x00 na\u0308ive \u2581 日本語 \N{STATION}\r\n"),
]
