"""64-bit SimHash fingerprints (Charikar, 2002). Similar texts have fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column

from riskloom.llm.texts import make_text_udf

HASH_SEED = 42
SHINGLE_WORDS = 3

_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed bigint. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Shingles are space-joined word n-grams with ASCII letters lowercased, and every occurrence counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def simhash(data: bytes) -> int:
        words = data.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*[islice(words, offset, None) for offset in range(shingle_size)]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return make_text_udf(simhash, "bigint")(text)
