"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Subword tokenizers split a text into words and encode each independently. Most words in a corpus repeat,
so texts are pre-split at boundaries that the tokenizer also splits on, and every worker caches the ids
of the words it has seen. An uncached, purely alphabetic word is passed directly to the tokenizer's
model, because normalization and pre-tokenization cost five times as much. If these optimizations change
a tokenizer's output on a set of probe texts, encoding falls back to whole texts.
"""

import os
import re
from array import array
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hitloom.llm.batches import to_bytes_list, to_binary_array, get_bytes_and_offsets

ID_TYPE = np.dtype("<u4")

# Each cached word takes about 150 bytes.
_MAX_CACHED_WORDS = 1_200_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 512
# Latin, Greek and Cyrillic letters, none of which combines with adjacent characters.
_ALPHABET = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_PARTS = (
    "the",
    "Éé",
    "中",
    "7",
    "'s",
    ".",
    "!?",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u0301",
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_ENDS_WORD = np.array([byte in b' \n.,;:!?)"' for byte in range(256)])
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_NON_WHITESPACE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts inside Spark tasks, appending ``end_id`` to each and adding no other special tokens.

    The vocabulary (a few megabytes) is broadcast, so executors don't need the file. A special token's
    string in a text is encoded as that token, the library default, unless ``special_as_text`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ) -> None:
        tokenizer_json = Path(path).read_text("utf-8")
        self._end_id = end_id
        self._special_as_text = special_as_text
        tokenizer = self._load(tokenizer_json)
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._by_word = _supports_per_word_encoding(tokenizer)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        # Workers reuse their copy of a broadcast value across tasks, so the encoder cached in it is reused too.
        worker_state = self._shared.value
        if "words" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["words"] = _WordEncoder(
                self._load(worker_state["definition"]), self._by_word
            )
        ids, offsets = worker_state["words"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self, tokenizer_json: str) -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer


class _WordEncoder:
    """Wraps a tokenizer with a bounded word cache. If ``by_word`` is false, each text is treated as one word."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool) -> None:
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._remembered: dict[bytes, bytes] = {}
        self._spellings = _spellings(tokenizer) if by_word else {}
        letters = "".join(map(chr, self._spellings)).strip()
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        distinct_ids = pa.array(
            self._ids_of(to_bytes_list(words.dictionary)), pa.large_binary()
        )
        ids, id_offsets = get_bytes_and_offsets(distinct_ids.take(words.indices))
        return (
            ids.view(np.uint32).astype(ID_TYPE, copy=False),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        slow_path_indices = []
        tokenize = self._tokenizer.model.tokenize
        is_alphabetic = self._plain_word.fullmatch
        for i in cache_misses:
            if is_alphabetic(word := words[i].decode()):
                ids[i] = array(
                    "I",
                    [token.id for token in tokenize(word.translate(self._spellings))],
                ).tobytes()
            else:
                slow_path_indices.append(i)
        for start in range(0, len(slow_path_indices), _WORDS_PER_CALL):
            batch_indices = slow_path_indices[start : start + _WORDS_PER_CALL]
            batch = [words[i].decode() for i in batch_indices]
            for i, encoding in zip(
                batch_indices,
                self._tokenizer.encode_batch_fast(batch, add_special_tokens=False),
            ):
                ids[i] = array("I", encoding.ids).tobytes()
        if len(self._remembered) + len(cache_misses) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        self._remembered.update(
            (words[i], ids[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from a leading space and each in-word letter to its normalized, pre-tokenized form."""

    def match_pretokenized(text: str, pattern: str) -> re.Match | None:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        return re.fullmatch(pattern, pieces[0][0]) if len(pieces) == 1 else None

    matches = {" ": match_pretokenized(" x", "(.*)x")} | {
        letter: match_pretokenized(f"x{letter}x", "x(.+)x") for letter in _ALPHABET
    }
    return (
        {ord(character): match[1] for character, match in matches.items() if match}
        if matches[" "]
        else {}
    )


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = ["".join(parts) for parts in product(_PROBE_PARTS, repeat=3)]
    texts = pa.array(
        probes + [f"{part}a  {part} a{part}" for part in added_tokens + _ALPHABET]
    )
    return all(
        map(
            np.array_equal,
            *(
                _WordEncoder(tokenizer, by_word).encode(texts)
                for by_word in (True, False)
            ),
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, between a letter and punctuation, before a word's space, after a lone LF."""
    is_boundary = np.zeros(len(data) + 1, bool)
    starts_word = _STARTS_NON_WHITESPACE.take(data)
    is_boundary[1:-1] = _IS_LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[2:-1] |= (
        starts_word[:-2]
        & (data[:-2] < 0x80)
        & (data[1:-1] == ord("\n"))
        & starts_word[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
