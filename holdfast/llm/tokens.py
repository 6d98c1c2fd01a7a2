"""Compute token ids and token counts for full texts using a pretrained tokenizer."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from holdfast.errors import ConfigurationError
from holdfast.llm.columns import text_of
from holdfast.llm.workers import map_batches

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# Per-worker cache limit, about 60 MB. Uncached words are tokenized once per batch.
WORD_CACHE_SIZE = 400_000
MAX_CACHED_WORD_LENGTH = 32
TEXTS_PER_CALL = 256

# Matches Latin letters, which normalization only lowercases, and any trailing punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&)*,.:;?]*)$"
# Delimits words that are tokenized in a single call.
_SEPARATOR = " \x01 "
_PROBE_TEXT = "Two  WORDS, then\nÉtude No. 12?!"


def vocabulary_path(file: str) -> str:
    """Resolve a relative path against ``TOKENIZER_DIR``. Return an absolute path unchanged."""
    if os.path.isabs(file):
        return file
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"Give the full path of {file}, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file readable by every executor, and the end-of-document token id.

    Set ``by_word`` only if the tokenizer lowercases text, drops whitespace and splits between
    letters and punctuation. Each distinct word is then tokenized once, which gives the same ids
    several times faster. The setting is ignored if it changes the ids of a probe text.
    """

    file: str
    end_id: int
    by_word: bool = False


WORD_BPE = Vocabulary("word_bpe_49k.json", end_id=2, by_word=True)


class _Encoder:
    """A per-worker tokenizer that caches the ids of the first words it sees, without eviction."""

    def __init__(self, path: str, by_word: bool) -> None:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self.by_word = by_word and self._encode_words(probe) == self._encode_whole(
            probe
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a packed binary value."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._tokenize(texts.to_pylist()), pa.binary())

    def _encode_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        ids = self._spell(dict_array.dictionary).take(dict_array.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _spell(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        stems = pc.coalesce(pc.utf8_lower(letters), words)
        suffixes = punctuation.fill_null("")
        return pc.binary_join_element_wise(
            self._recall(stems), self._recall(suffixes), b""
        )

    def _recall(self, parts: pa.Array) -> pa.Array:
        dict_array = parts.dictionary_encode()
        words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        token_ids = list(map(self.known.get, words))
        cache_misses = [
            position for position, ids in enumerate(token_ids) if ids is None
        ]
        for start in range(0, len(cache_misses), TEXTS_PER_CALL):
            positions = cache_misses[start : start + TEXTS_PER_CALL]
            batch = [words[position] for position in positions]
            for position, word, ids in zip(
                positions, batch, self._together(batch), strict=True
            ):
                token_ids[position] = ids
                if (
                    len(self.known) < WORD_CACHE_SIZE
                    and len(word) <= MAX_CACHED_WORD_LENGTH
                ):
                    self.known[word] = ids
        return pa.array(token_ids, pa.binary()).take(dict_array.indices)

    def _together(self, words: list[str]) -> Iterable[bytes]:
        """Tokenize words as one joined text, or individually if any contains the separator."""
        joined, separator = self._tokenize([_SEPARATOR.join(words), _SEPARATOR])
        parts = joined.split(separator) if separator else []
        return parts if len(parts) == len(words) else self._tokenize(words)

    def _tokenize(self, texts: Iterable[str]) -> Iterator[bytes]:
        remaining = iter(texts)
        while batch := list(islice(remaining, TEXTS_PER_CALL)):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)


@lru_cache(maxsize=1)
def _get_encoder(path: str, by_word: bool) -> _Encoder:
    return _Encoder(path, by_word)


def token_count(text: Column | str, vocabulary: Vocabulary = WORD_BPE) -> Column:
    """Count the tokens in a text, including the end token. Null and empty texts count as 1."""
    path = vocabulary_path(vocabulary.file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        ids = _get_encoder(path, vocabulary.by_word).encode(texts)
        return pc.add(pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_BYTES), 1)

    return map_batches(count_tokens, "long", text_of(text))


def token_chunks(
    text: Column | str, chunk_size: int, vocabulary: Vocabulary = WORD_BPE
) -> Column:
    """Return a text's token ids and the end id as binary chunks of at most ``chunk_size`` ids."""
    path = vocabulary_path(vocabulary.file)
    step = chunk_size * ID_BYTES
    end_token = struct.pack("<I", vocabulary.end_id)

    def encode_chunks(texts: pa.Array) -> pa.Array:
        encoded = _get_encoder(path, vocabulary.by_word).encode(texts)
        documents = (ids + end_token for ids in encoded.to_pylist())
        chunks = [
            [ids[i : i + step] for i in range(0, len(ids), step)] for ids in documents
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    return map_batches(encode_chunks, "array<binary>", text_of(text))
