"""Cutting Arrow batches of texts into words inside a task, without a Python step per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Arrays with a number for each word of this much text stay in the processor's cache.
CACHE_BYTES = 256 << 10

_SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
_PREFIX_BYTES = 8
_FILTER_BITS = 20
_PREFIX_MASKS = np.array(
    [256**size - 1 for size in range(_PREFIX_BYTES + 1)], np.uint64
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_ASCII_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """The words of several texts, laid end to end.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]`` words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class WordSpans(NamedTuple):
    """The words of several texts, left where they are in the texts' bytes.

    Word ``i`` is ``content[edges[2 * i] : edges[2 * i + 1]]``. Text ``t`` has ``counts[t]`` words.
    """

    content: np.ndarray
    edges: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Where each word starts."""
        return self.edges[::2]

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each word."""
        return self.edges[1::2] - self.starts

    def strings(self, places: np.ndarray) -> pa.Array:
        """The words with the given numbers."""
        if not len(places):
            return pa.array([], pa.large_string())
        buffers = pa.py_buffer(self.edges), pa.py_buffer(self.content)
        return pa.LargeStringArray.from_buffers(len(self.edges) - 1, *buffers).take(
            2 * places
        )


def find_word_spans(texts: pa.Array) -> WordSpans:
    """The words that ``split_words`` finds, without making strings of them."""
    offsets, content = _to_padded_bytes(texts.fill_null(""))
    return _spans_from_mask(
        offsets,
        content,
        (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r"))),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The runs between ASCII white space. A null text has none."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    owners = pc.list_parent_indices(pieces).to_numpy()[filled]
    return TokenizedTexts(
        encoded.dictionary,
        codes[filled],
        owners,
        np.bincount(owners, minlength=len(texts)),
    )


def prefilter_words(
    texts: pa.Array, whole: Sequence[str], prefixes: Sequence[str]
) -> TokenizedTexts:
    """The words of the ``plain`` texts that are among ``whole`` or start with one of ``prefixes``, and a few others.

    Words are sifted by a hash of their first bytes, so most never become strings. ``counts`` covers them all.
    """
    texts = normalise_texts(texts)
    sift = _build_word_filter(tuple(whole), tuple(prefixes))
    kept, owners, counts = [], [], []
    for part in [*iter_text_slices(texts, CACHE_BYTES)] or [slice(0, 0)]:
        offsets, content = _to_padded_bytes(texts[part])
        words = _spans_from_mask(offsets, content, content != ord(" "))
        places = sift(words)
        kept.append(words.strings(places))
        owners.append(
            part.start + np.searchsorted(np.cumsum(words.counts), places, side="right")
        )
        counts.append(words.counts)
    encoded = pa.concat_arrays(kept).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate(owners),
        np.concatenate(counts),
    )


def normalise_texts(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space for everything but letters and digits. Null becomes empty."""
    texts = texts.fill_null("")
    wide = pc.invert(pc.string_is_ascii(texts))
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts.filter(wide)), _NON_ASCII_PUNCTUATION, " "
    )
    _, offsets, content = pc.replace_with_mask(texts, wide, lowered).buffers()
    blanked = pa.py_buffer(content.to_pybytes().translate(_ASCII_NORMALISATION_TABLE))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, blanked])


def count_pairs(
    owners: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (owner, item) pairs in ascending order, and how often each occurs. Both fit 31 bits."""
    pairs, counts = np.unique(owners.astype(np.int64) << 32 | items, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def iter_text_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound the working memory whatever the size of a batch."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """The column that ``compute`` makes of a text column, slice by slice. Broken UTF-8 is mended first."""

    def sliced(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in iter_text_slices(texts)]
        )

    return arrow_udf(sliced, result_type)(make_valid_utf8(text))


def read_uint64_le(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The eight bytes from each of ``starts`` as one number, the first byte lowest."""
    return np.ndarray(
        max(0, len(content) - _PREFIX_BYTES + 1), "<u8", content, strides=(1,)
    )[starts]


@lru_cache(maxsize=1)
def _build_word_filter(
    whole: tuple[str, ...], prefixes: tuple[str, ...]
) -> Callable[[WordSpans], np.ndarray]:
    """A sieve for each length of prefix, behind one on the fewest bytes that spares them most words."""
    bounds, spellings = _to_padded_bytes(pa.array([*whole, *prefixes], pa.string()))
    sizes = np.diff(bounds) - _PREFIX_BYTES
    wanted = _read_word_prefixes(spellings, bounds[:-1], sizes)
    widths = np.where(
        np.arange(len(sizes)) < len(whole),
        _PREFIX_BYTES,
        np.minimum(sizes, _PREFIX_BYTES),
    )
    narrowest = widths.min(initial=_PREFIX_BYTES)
    coarse = _build_prefix_filter(wanted, narrowest)
    fine = {
        width: _build_prefix_filter(wanted[widths == width], width)
        for width in np.unique(widths).tolist()
    }

    def sift(words: WordSpans) -> np.ndarray:
        heads = _read_word_prefixes(words.content, words.starts, words.sizes)
        places = np.flatnonzero(coarse.take(_hash_prefixes(heads, narrowest)))
        heads = heads[places]
        passed = np.zeros(len(places), bool)
        for width, sieve in fine.items():
            passed |= sieve.take(_hash_prefixes(heads, width))
        return places[passed]

    return sift


def _spans_from_mask(
    offsets: np.ndarray, content: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return WordSpans(content, edges, np.diff(np.searchsorted(edges, offsets) // 2))


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the texts, each followed by enough spaces to read a head from anywhere in it."""
    nothing, spaces = pa.array(["", " " * _PREFIX_BYTES], pa.large_string())
    _, offsets, content = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), nothing, spaces
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return offsets, np.frombuffer(content, np.uint8, offsets[-1])


def _read_word_prefixes(
    content: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """The first bytes of each word as one number, with zeros beyond the word's end."""
    return read_uint64_le(content, starts) & _PREFIX_MASKS.take(sizes, mode="clip")


def _build_prefix_filter(heads: np.ndarray, width: int) -> np.ndarray:
    sieve = np.zeros(1 << _FILTER_BITS, bool)
    sieve[_hash_prefixes(heads, width)] = True
    return sieve


def _hash_prefixes(heads: np.ndarray, width: int) -> np.ndarray:
    slots = heads & _PREFIX_MASKS[width]
    slots *= np.uint64(0x9E3779B97F4A7C15)
    slots >>= np.uint64(64 - _FILTER_BITS)
    return slots.view(np.int64)
