"""Estimate a string's entropy using zstandard compression, primed with identifiers and the surrounding text.

The compression dictionary has three parts: entropy tables trained on identifiers, a vocabulary of identifier words,
and the surrounding text. Names and placeholders compress to five bits per character or less, since they use common
letters or match the dictionary. Random keys take seven to nine. Scoring is case-insensitive.
"""

import random
import string
from collections.abc import Sequence
from dataclasses import dataclass

import zstandard

# Words commonly used in credential names and placeholders in source code and documentation.
COMMON_WORDS = """
    access account admin api application auth authentication authorization bearer cache change client config
    connection credential current data database default development dummy enter environment example file from get
    goes header here insert key length local manager name null password path placeholder private production provider
    public redacted refresh replace request response sample secret server service session settings storage string
    test this token type user value with your
""".split()

# Character sequences commonly typed as placeholders.
KEYBOARD_SEQUENCES = (
    string.ascii_lowercase,
    "01234567890abcdef",
    "0123456789abcdef",
    "qwertyuiop",
    "asdfghjkl",
)

# Zstandard leaves very short inputs uncompressed and adds overhead for the first match. This prefix avoids both biases.
_COMPRESSION_PREFIX = b"authentication_" + bytes(
    random.Random(0).choices(b"etaonrsic", k=96)
)

# Strings are measured in chunks because the greedy strategy reuses the dictionary's entropy tables on short inputs.
_CHUNK_BYTES = 64
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 17,
    "hash_log": 14,
    "chain_log": 14,
    "search_log": 5,
    "min_match": 6,
}


@dataclass(frozen=True)
class IdentifierDictionary:
    """A zstandard dictionary trained on identifiers. It can be extended by appending text to `content`."""

    content: bytes

    @classmethod
    def of(cls, words: Sequence[str] = ()) -> "IdentifierDictionary":
        """Build a dictionary from `COMMON_WORDS` and `words`, which should be sorted by descending frequency."""
        vocabulary = list(dict.fromkeys([*COMMON_WORDS, *map(str.lower, words)]))
        rng = random.Random(0)
        weights = [
            1 / max(rank, len(COMMON_WORDS)) ** 2 for rank in range(len(vocabulary))
        ]
        sampled_words = rng.choices(vocabulary, weights, k=9000)
        identifiers = [
            rng.choice(["_", "_", "-", ".", ""]).join(sampled_words[i : i + 3])
            for i in range(0, len(sampled_words), 3)
        ]
        trained_dictionary = zstandard.train_dictionary(
            1024, [name.encode() for name in identifiers], k=64, d=6, level=3
        )
        return cls(
            trained_dictionary.as_bytes()
            + "_".join([*reversed(vocabulary), *KEYBOARD_SEQUENCES]).encode()
        )

    def bits_per_character(self, value: str, context: str = "") -> float:
        """Return the increase in compressed size caused by `value`, in bits per character."""
        dictionary = zstandard.ZstdCompressionDict(
            self.content + context.lower().encode()
        )
        parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMETERS)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        data = value.lower().encode()
        baseline_size = len(compress(_COMPRESSION_PREFIX))
        chunks = (data[i : i + _CHUNK_BYTES] for i in range(0, len(data), _CHUNK_BYTES))
        return (
            8
            * sum(
                len(compress(_COMPRESSION_PREFIX + chunk)) - baseline_size
                for chunk in chunks
            )
            / max(len(value), 1)
        )
