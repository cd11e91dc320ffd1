"""Compare MinHash fingerprints with a non-vectorised reference implementation using Python integers."""

from __future__ import annotations

from functools import reduce

from starloom.llm.fingerprints import minhash_fingerprint
from tests.llm.corpus import make_documents, random_words, sample_rows, shingles
from tests.support import collect_sorted_rows

# The increment of the SplitMix64 generator, and the shifts and multipliers of its output function.
SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def splitmix64_mix(value: int) -> int:
    return reduce(
        lambda x, step: (x ^ x >> step[0]) * step[1] % 2**64,
        SPLITMIX_STEPS,
        value % 2**64,
    )


def word_hash(word: str) -> int:
    data = word.encode()
    first, *rest = (
        int.from_bytes(data[offset : offset + 8], "little")
        for offset in range(0, len(data), 8)
    )
    tail_hash = sum(
        splitmix64_mix(splitmix64_mix(block) + 8 * n * SPLITMIX_INCREMENT)
        for n, block in enumerate(rest, 1)
    )
    return splitmix64_mix(
        splitmix64_mix(first) + tail_hash + len(data) * SPLITMIX_INCREMENT
    )


def reference_minhash_signature(
    text: str | None, shingle_size: int, num_permutations: int
) -> bytes:
    shingle_hashes = [
        splitmix64_mix(
            sum(
                word_hash(w) * SPLITMIX_INCREMENT ** (shingle_size - n)
                for n, w in enumerate(words, 1)
            )
        )
        >> 32
        for words in shingles(text, shingle_size)
    ]

    def compute_min_hash(permutation: int) -> int:
        multiplier, addend = (
            splitmix64_mix((permutation + (seed << 32)) * SPLITMIX_INCREMENT)
            for seed in (1, 2)
        )
        return min(
            (((multiplier | 1) * x + addend) % 2**32 for x in shingle_hashes),
            default=2**32 - 1,
        )

    return b"".join(
        compute_min_hash(permutation).to_bytes(4)
        for permutation in range(1, num_permutations + 1)
    )


def test_minhash_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É é 🙂",
        "a b c d e " * 9,
        "x" * 8,
        "x\x00" * 500,
    ]
    texts += [
        " ".join(random_words(seed, num_words))
        for seed, num_words in enumerate((4, 5, 6, 3000))
    ]
    texts += [text for text, in sample_rows("documents", "text", scale="sf0.001")[:20]]
    docs_df = make_documents(spark, enumerate(texts))
    for shingle_size, num_permutations in ((5, 128), (1, 7)):
        actual = collect_sorted_rows(
            docs_df.select(
                "doc_id", minhash_fingerprint("text", shingle_size, num_permutations)
            )
        )
        assert actual == [
            (n, reference_minhash_signature(text, shingle_size, num_permutations))
            for n, text in enumerate(texts)
        ]
