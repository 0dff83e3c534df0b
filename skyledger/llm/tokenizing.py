"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from array import array
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.memory import release_free_memory
from skyledger.llm.texts import NOT_WHITESPACE, Texts, as_bytes

MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 256
BLOCK_BYTES = 4 << 20
# Byte lookup table of punctuation that never follows a letter within a word, contraction or special token.
PUNCTUATION = bytes(byte in b'.,;:!?)"#$%&*' for byte in range(256))


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int, by_word: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and untruncated token ``ids``, adding ``eos_id`` but no other special tokens.

    ``ids`` holds little-endian unsigned integers of ``id_bytes`` each: 2 if the vocabulary fits, otherwise 4. Null
    texts are treated as empty. ``tokenizer_file`` only needs to exist on the driver.

    Set ``by_word`` only for tokenizers that fold case, drop whitespace, and encode each word and punctuation mark
    independently. Workers then cache the token ids of each word, which gives the same result several times
    faster.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    driver_tokenizer = Tokenizer.from_str(tokenizer_json)
    if by_word and not _supports_word_encoding(driver_tokenizer):
        raise ValueError(f"{tokenizer_file} doesn't encode word by word")
    max_id = max(eos_id, *driver_tokenizer.get_vocab().values())
    dtype = np.dtype("<u2" if max_id <= 0xFFFF else "<u4")
    # Workers reuse broadcast values, so the word cache persists across tasks.
    empty_cache = dict.fromkeys(("words", "ids"), pa.array([], pa.large_binary()))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, empty_cache)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_state.value[0])
        word_cache = broadcast_state.value[1]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            release_free_memory()
            for rows, texts in Texts.of(batch["text"]).blocks(BLOCK_BYTES):
                ids = (
                    _encode_with_word_cache(texts, tokenizer, dtype, word_cache)
                    if by_word
                    else _encode_full_texts(texts, tokenizer, dtype)
                )
                ids_with_eos = np.insert(
                    ids.data.view(dtype), ids.offsets[1:] // dtype.itemsize, eos_id
                )
                ids = Texts(
                    ids_with_eos.view(np.uint8),
                    ids.offsets + dtype.itemsize * np.arange(len(ids) + 1),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "ids": ids.to_arrow().cast(pa.binary()),
                    }
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
    return texts_df.mapInArrow(encode, "doc_id long, ids binary").withColumn(
        "id_bytes", F.lit(dtype.itemsize)
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
        tokenizer.normalizer.normalize_str(f" Ab,\n{ascii_lowercase}")
    )
    return [piece for piece, _ in pieces] == ["ab", ",", ascii_lowercase]


def _encode_full_texts(texts: Texts, tokenizer: Tokenizer, dtype: np.dtype) -> Texts:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.strings()
    )
    return Texts.of(
        pa.array([np.array(encoding.ids, dtype).tobytes() for encoding in encodings])
    )


def _split_normalized_words(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return normalized words and each text's offsets into them, so "Word," and "word" share a cache entry.

    Punctuation after an ASCII letter starts a new word. A leading capital is lowercased unless it may be followed
    by a combining accent, which might compose with only one of the two cases.
    """
    words, word_offsets = texts.words(NOT_WHITESPACE)
    data, word_starts = words.data, words.offsets[:-1]
    capital_indices = word_starts[data[word_starts] - ord("A") < 26]
    data[capital_indices[data.take(capital_indices + 1, mode="clip") < 128]] |= 0x20

    punct_indices = (
        np.flatnonzero(np.frombuffer(data.tobytes().translate(PUNCTUATION), bool)[1:])
        + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[words.offsets] = is_boundary[
        punct_indices[(data[punct_indices - 1] | 0x20) - ord("a") < 26]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(data, boundaries), np.searchsorted(
        boundaries, words.offsets[word_offsets]
    )


def _encode_with_word_cache(
    texts: Texts, tokenizer: Tokenizer, dtype: np.dtype, cache: dict[str, pa.Array]
) -> Texts:
    """Encode texts, caching ``words`` and their ``ids`` in Arrow arrays (a quarter the size of Python objects)."""
    words, word_offsets = _split_normalized_words(texts)
    vocabulary, word_indices = words.dictionary()
    matches = pc.index_in(cache["words"], value_set=vocabulary.to_arrow())
    cache_indices = np.full(len(vocabulary), -1)
    cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )

    cache_misses = vocabulary.take(np.flatnonzero(cache_indices < 0)).to_arrow()
    encoded = [cache["ids"]]
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(
        len(cache_misses)
    )
    for start in range(0, len(cache_misses), WORDS_PER_CALL):
        word_batch = (
            cache_misses[start : start + WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded.append(
            pa.array(_encode_words(word_batch, tokenizer, dtype), pa.large_binary())
        )
    encoded = pa.concat_arrays(encoded)

    # Frequent words appear early, so a full cache stops accepting new words instead of evicting old ones.
    if len(cache["words"]) < MAX_CACHED_WORDS:
        cache["words"] = pa.concat_arrays([cache["words"], cache_misses])[
            :MAX_CACHED_WORDS
        ]
        cache["ids"] = encoded[:MAX_CACHED_WORDS]
    ids = Texts.of(encoded.take(cache_indices).take(word_indices))
    return Texts(ids.data, ids.offsets[word_offsets])


def _encode_words(
    words: list[bytes], tokenizer: Tokenizer, dtype: np.dtype
) -> list[bytes]:
    """Return each word's token ids. Words of only a-z need no preprocessing and go straight to the model."""
    tokenize_word = tokenizer.model.tokenize
    is_plain = [word.isalpha() and word.islower() for word in words]
    fallback_words = [
        word for word, plain in zip(words, is_plain, strict=True) if not plain
    ]
    fallback_ids = iter(_encode_joined_words(fallback_words, tokenizer, dtype))
    return [
        (
            array(
                dtype.char, [token.id for token in tokenize_word(word.decode())]
            ).tobytes()
            if plain
            else next(fallback_ids)
        )
        for word, plain in zip(words, is_plain, strict=True)
    ]


def _encode_joined_words(
    words: list[bytes], tokenizer: Tokenizer, dtype: np.dtype
) -> list[bytes]:
    """Encode the words as a single string, then split the ids by word using the token offsets."""
    strings = [word.decode(errors="replace") for word in words]
    encoding = tokenizer.encode(" ".join(strings), add_special_tokens=False)
    word_starts = lengths_to_offsets([len(string) + 1 for string in strings])
    boundaries = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * dtype.itemsize
    )
    ids = np.array(encoding.ids, dtype).tobytes()
    return [ids[start:end] for start, end in pairwise(boundaries.tolist())]
