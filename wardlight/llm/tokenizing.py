"""Encode batches of text into token ids using a ``tokenizers`` definition file."""

import json
import os
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Tokenizer steps that process the text on each side of ASCII whitespace independently and drop the whitespace itself.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_KNOWN = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_REMEMBERED_BYTES = 48 << 20
_PAGE_BYTES = 1 << 20
_WORDS_AT_ONCE, _WORDS_PER_TEXT = 2048, 64
_DIVIDER = " \x01 "
_ID_BYTES = 4


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the full text."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in _WORD_SPLITTERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
    )


class Encoder:
    """Encodes full texts without added special tokens, truncation or padding.

    Most words in a corpus are repeats, so when the tokenizer definition guarantees identical ids, each distinct
    word is encoded once and stored in a size-bounded cache.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.word_by_word = _supports_per_word_encoding(json.loads(definition))
        self._divider_ids = self._ids(_DIVIDER)
        self._known = _KNOWN.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.word_by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_array = words.flatten().cast(pa.string()).dictionary_encode()
            encoded = self._recall(dict_array.dictionary).take(dict_array.indices)
            text_offsets = words.offsets.to_numpy()
        else:
            encoded = self._encode_each(texts.to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        _, offsets_buffer, data_buffer = encoded.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[text_offsets] // _ID_BYTES
        return np.frombuffer(data_buffer, np.uint32, bounds[-1]), np.diff(bounds)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_each(self, texts: Iterable[str]) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts], pa.large_binary()
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode words joined by a separator to reduce per-text overhead, or individually if its id is ambiguous."""
        ids = np.concatenate(
            [
                self._ids(_DIVIDER.join([*batch, ""]))
                for batch in batched(words, _WORDS_PER_TEXT)
            ]
        )
        is_separator = np.isin(ids, self._divider_ids)
        if len(self._divider_ids) != 1 or is_separator.sum() != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
            * _ID_BYTES
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's ids as bytes, caching any misses. Arrow arrays use far less memory than a dict."""
        word_indices = pc.index_in(self._known["word"], value_set=words)
        cached_ids = self._known["ids"].filter(word_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[word_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        miss_indices = np.flatnonzero(take_indices < 0)
        take_indices[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))
        miss_batches = batched(
            words.take(miss_indices).to_numpy(zero_copy_only=False), _WORDS_AT_ONCE
        )
        new_entries = [
            pa.record_batch([pa.array(batch), self._encode_words(batch)], schema=_KNOWN)
            for batch in miss_batches
        ]
        self._remember(new_entries)
        return pa.concat_arrays(
            [cached_ids.combine_chunks(), *(batch["ids"] for batch in new_entries)]
        ).take(take_indices)

    def _remember(self, new_entries: Iterable[pa.RecordBatch]) -> None:
        """Add entries to the cache, which is paged so that an append copies only the last page."""
        pages = self._known.to_batches()
        for batch in new_entries:
            has_capacity = pages and pages[-1].nbytes < _PAGE_BYTES
            pages.append(
                pa.concat_batches([pages.pop(), batch]) if has_capacity else batch
            )
        self._known = pa.Table.from_batches(pages, _KNOWN)
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known[: self._known.num_rows // 2]


@lru_cache(maxsize=1)
def get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
