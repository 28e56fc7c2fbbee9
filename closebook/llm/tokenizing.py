"""Encode texts as token ids using a ``tokenizers`` vocabulary file.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers, so Spark
can move them without per-element overhead. Unpack them with ``numpy.frombuffer(value, ID_TYPE)``.
"""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from closebook.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    split_words,
    flat_bytes,
    to_list,
)

ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 100

# Pipeline of common tokenizers with an end-of-word suffix, which lowercase and drop whitespace.
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Maps each byte above 0x20 (space) to the code point that represents it in a byte-level vocabulary.
_BYTE_TO_CODE_POINT = [
    *range(0x7F),
    *range(0x121, 0x143),
    *range(0xA1, 0xAD),
    0x143,
    *range(0xAE, 0x100),
]


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so that executors do not need a local copy."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def get_worker_encoder(broadcast: Broadcast) -> "Encoder":
    """Return this worker process's cached encoder, which its tasks reuse sequentially."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = create_encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


def create_encoder(definition: str) -> "Encoder":
    """Create the fastest encoder compatible with a tokenizer's JSON definition."""
    return (WordEndEncoder if _marks_word_ends(json.loads(definition)) else Encoder)(
        definition
    )


class Encoder:
    """Caching encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer encodes each word independently, and most words repeat. Texts are
    therefore split at boundaries the tokenizer is guaranteed to use too, and only cache misses
    are passed to the library. All other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema(
            dict.fromkeys(["word", "ids"], pa.large_binary())
        ).empty_table()

        config = json.loads(definition)
        self._by_word = _encodes_words_independently(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        # A byte-level vocabulary represents each byte as one character.
        token_sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self.largest_id = max(token_sizes)
        self._token_bytes = np.array(
            [token_sizes.get(i, 0) for i in range(self.largest_id + 1)]
        )
        # In UTF-8, non-ASCII whitespace starts with one of these four bytes.
        ambiguous_bytes = {
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token[0] for token in added_tokens),
        }
        self._opens_word = byte_lookup_table(set(range(0x21, 0x100)) - ambiguous_bytes)
        self._ends_word = byte_lookup_table(
            set(b".,;:!?") - set(b"".join(added_tokens))
        )
        self._letter = byte_lookup_table(string.ascii_letters.encode())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and bounds of non-null texts, appending ``end_id`` to each if given."""
        data, bounds = flat_bytes(texts)
        if not len(data):
            ids = np.zeros(0, ID_TYPE)
        elif self._by_word:
            words = self._words(data, bounds)
            packed, bounds = flat_bytes(
                self._recall(words.vocabulary).take(words.codes)
            )
            ids = packed.view(ID_TYPE)
            bounds = bounds[words.bounds] // ID_TYPE.itemsize
        else:
            ids, bounds = self._encode(texts)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Split before a space or around a newline that precedes a word, and before punctuation."""
        can_start_word = self._opens_word[data]
        can_start_word[bounds[bounds < len(data)]] = False
        split_mask = can_start_word[1:] & (data[:-1] == ord("\n"))
        split_mask[:-1] |= split_mask[1:] | can_start_word[2:] & (
            data[1:-1] == ord(" ")
        )
        punct_indices = np.flatnonzero(self._ends_word[data[1:]])
        split_mask[punct_indices] |= self._letter[data[punct_indices]]
        return split_words(data, bounds, split_mask)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding and caching any cache misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        hit_indices = pc.index_in(self._known["word"], words)
        index_chunks = [hit_indices.drop_null().to_numpy()]
        id_chunks = self._known["ids"].filter(hit_indices.is_valid()).chunks
        is_miss = np.ones(len(words), bool)
        is_miss[index_chunks[0]] = False

        is_joinable = is_miss.copy()
        is_joinable[is_miss] = self._can_be_joined(words.filter(is_miss))
        for mask, encode in (
            (is_joinable, self._encode_joined),
            (is_miss & ~is_joinable, self._encode),
        ):
            if len(uncached_words := words.filter(mask)):
                index_chunks.append(np.flatnonzero(mask))
                id_chunks.append(to_binary_array(*encode(uncached_words)))
                new_entries = pa.table({"word": uncached_words, "ids": id_chunks[-1]})
                self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays([words[:0], *id_chunks]).take(
            np.argsort(np.concatenate(index_chunks))
        )

    def _can_be_joined(self, words: pa.Array) -> np.ndarray:
        data, bounds = flat_bytes(words)
        first_byte, second_byte = (
            data.take(bounds[:-1] + offset, mode="clip") for offset in (0, 1)
        )
        return (
            (np.diff(bounds) > 1)
            & (first_byte == ord(" "))
            & self._opens_word[second_byte]
        )

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to reduce call overhead; leading spaces keep them separate."""
        data, bounds = flat_bytes(words)
        ids, _ = self._encode(
            to_binary_array(data, np.append(bounds[:-1:_WORDS_PER_CALL], len(data)))
        )
        return ids, lengths_to_bounds(self._token_bytes[ids]).searchsorted(bounds)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in to_list(texts.cast(pa.large_string()))
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), lengths_to_bounds(
            list(map(len, id_lists))
        )


class WordEndEncoder(Encoder):
    """Encoder for tokenizers that lowercase, drop whitespace and add an end-of-word suffix.

    These tokenizers spend most of their time on normalization and pre-tokenization. A word of Latin
    letters only needs lowercasing, so it is passed directly to the BPE model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._by_word = True
        self._blank = byte_lookup_table(b" \t\n\r")
        added_token_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._ends_word = byte_lookup_table(
            map(ord, set(string.punctuation) - set(added_token_chars))
        )
        # UTF-8 continuation bytes of the Latin letters from U+00C0 to U+00FF.
        self._ends_accented = byte_lookup_table(
            set(range(0x80, 0xC0)) - set("×÷".encode())
        )
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        suffix = self._merges.model.end_of_word_suffix
        word_end_ids = [
            token_id
            for token, token_id in self._merges.get_vocab().items()
            if token.endswith(suffix)
        ]
        self._is_last = np.isin(np.arange(self.largest_id + 1), word_end_ids)

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Split on whitespace, which is dropped, and between a letter and punctuation."""
        non_whitespace = ~self._blank[data]
        split_before = ~np.roll(non_whitespace, 1)
        punct_indices = np.flatnonzero(self._ends_word[data])
        lead_byte, prev_byte = (
            data.take(punct_indices - offset, mode="clip") for offset in (2, 1)
        )
        split_before[punct_indices] |= (
            self._letter[prev_byte]
            | (lead_byte == 0xC3) & self._ends_accented[prev_byte]
        )
        bounds = bounds - np.flatnonzero(~non_whitespace).searchsorted(bounds)
        return split_words(
            data[non_whitespace], bounds, split_before[non_whitespace][1:]
        )

    def _can_be_joined(self, words: pa.Array) -> np.ndarray:
        is_latin = pc.match_substring_regex(
            words.cast(pa.large_string()), "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
        )
        return is_latin.to_numpy(zero_copy_only=False)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lowercased = to_list(
            pc.utf8_lower(words.cast(pa.large_string())).cast(pa.large_binary())
        )
        chunk_starts = range(0, len(lowercased), _WORDS_PER_CALL)
        joined = (
            b" ".join(lowercased[start : start + _WORDS_PER_CALL])
            for start in chunk_starts
        )
        lines = [
            line.decode("latin-1").translate(_BYTE_TO_CODE_POINT) for line in joined
        ]
        encoded = self._merges.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(line.ids for line in encoded), ID_TYPE)
        return ids, np.append(0, np.flatnonzero(self._is_last[ids]) + 1)


def _marks_word_ends(config: dict) -> bool:
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    return (
        (config["normalizer"] or {}).get("normalizers") == _EXPECTED_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _EXPECTED_PRE_TOKENIZERS
        and bool(suffix)
        and all(
            character + suffix in model["vocab"] for character in ByteLevel.alphabet()
        )
        and _has_plain_added_tokens(config)
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


def _has_plain_added_tokens(config: dict) -> bool:
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and _has_plain_added_tokens(config)
    )
