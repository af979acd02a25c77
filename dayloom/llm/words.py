"""Split batches of texts into words and hash them."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dayloom.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def hash_words(
    texts: pa.Array, *transforms: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and transform, in word order, and per-text offsets.

    Texts are split on ASCII whitespace. Each transform is applied once per distinct word, and
    empty results are dropped.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded = words.flatten().dictionary_encode()
    variants = pa.concat_arrays(
        [transform(encoded.dictionary).cast(pa.binary()) for transform in transforms]
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, variants.to_pylist()), np.uint64)
    transform_offsets = np.arange(len(transforms), dtype=np.int32) * len(
        encoded.dictionary
    )
    indices = np.add.outer(encoded.indices.to_numpy(), transform_offsets).ravel()
    is_nonempty = (pc.binary_length(variants).to_numpy() > 0).take(indices)
    offsets = lengths_to_offsets(is_nonempty)[
        words.offsets.to_numpy() * len(transforms)
    ]
    return hashes.take(indices[is_nonempty]), offsets
