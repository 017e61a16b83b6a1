"""Wrapper for a pretrained tokenizer that is loaded once and broadcast to all tasks."""

import hashlib
import importlib.metadata
import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loantide.llm.arrays import sizes_to_offsets, slice_by_weight
from loantide.llm.words import to_utf8_bytes

# Bytes of text per ``encode`` call, large enough that looking up the distinct words is cheap relative to extracting them.
ENCODE_BYTES = 2**22

# Default capacity of each Python worker's word cache, and the longest word it stores. A full cache is about 100 MB.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# Limit batch sizes because the libraries use at least 100 bytes of memory per returned token.
_BYTES_PER_CALL = 2**16
_WORDS_PER_RUN = 256

# Preprocessing steps that guarantee no token spans a word boundary.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_STEPS = (
    [_BYTE_LEVEL],
    [
        {"type": "NFC"},
        _COLLAPSE_WHITESPACE,
        {"type": "Lowercase"},
        _WORD_SPLIT,
        _BYTE_LEVEL | {"use_regex": False},
    ],
)

# Serialised SentencePiece normaliser spec: identity normalisation, add a prefix space, preserve all other whitespace.
_PLAIN_NORMALISER = b"\x0a\x08identity\x12\x00\x18\x01\x20\x00"

# Bytes that map to themselves in a byte-level vocabulary. The rest map, in order, to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# A word starts at a space or newline before a visible character, or at a period or comma after an ASCII letter.
# Bytes 0xC2 and 0xE1-0xE3 don't count as visible because they can start Unicode whitespace. Neither does "<", which
# can start a special token, and the library splits the text just before those.
_GAP, _VISIBLE, _STOP, _LETTER = 1, 2, 4, 8
_BYTE_KINDS = bytes(
    _GAP * (byte in b" \n")
    + _VISIBLE * (byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3")
    + _STOP * (byte in b".,")
    + _LETTER * bytes([byte]).isalpha()
    for byte in range(256)
)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Tokenizer:
    """Encodes text using ``tokenizers`` for a ``.json`` file or ``sentencepiece`` for a ``.model`` file.

    No tokens are added and nothing is truncated. Special tokens in the input follow the library's default behaviour,
    or are treated as plain text if ``special_strings`` is false. The file only needs to exist on the driver. If the
    definition shows that words are encoded independently, each distinct word is encoded once and cached, up to
    ``remembered_words`` entries. Otherwise, whole texts are passed to the library.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Path,
        special_strings: bool = True,
        remembered_words: int | None = None,
    ) -> None:
        path = Path(path)
        self._remembered_words = remembered_words or _REMEMBERED_WORDS
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path.name} is neither a .json nor a .model file")
        definition = path.read_bytes()
        if path.suffix == ".json" and not special_strings:
            definition = _strip_special_tokens(definition)
        self._library = "tokenizers" if path.suffix == ".json" else "sentencepiece"
        steps = (
            _get_preprocessing_steps(json.loads(definition))
            if path.suffix == ".json"
            else []
        )
        self._adds_space = path.suffix == ".model" and _is_wordwise_sentencepiece(
            definition
        )
        self._wordwise = steps in _WORDWISE_STEPS or self._adds_space
        self.keeps_every_byte = steps == [_BYTE_LEVEL] or self._adds_space
        self._ignores_spacing = self._wordwise and _COLLAPSE_WHITESPACE in steps
        # Workers reuse broadcast values across tasks, so this dictionary also serves as a per-worker cache.
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        library_version = (
            f"{self._library} {importlib.metadata.version(self._library)} ".encode()
        )
        self.version = hashlib.sha256(library_version + definition).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise the text without changing its tokens. Null becomes an empty string.

        Case is preserved even for a lowercasing tokenizer, since special tokens are matched before lowercasing.
        """
        text = F.coalesce(text, F.lit(""))
        return (
            F.trim(F.regexp_replace(text, r"[\t-\r]\s*+| \s++", " "))
            if self._ignores_spacing
            else text
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, along with per-text offsets."""
        return self.encode_stretches(
            [b" " + text if text and self._adds_space else text for text in texts]
        )

    def encode_stretches(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but for spans split at ``word_starts``. A lossless tokenizer adds no prefix space."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if not self._wordwise:
            return self._encode_each(texts)
        data = b"".join(texts)
        text_offsets = sizes_to_offsets(list(map(len, texts)))
        is_boundary = self.word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        _, offsets_buffer, ids_buffer = (
            self._recall(words.dictionary).take(words.indices).buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(ids_buffer, "<u4", offsets[-1]), offsets

    def word_starts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where the concatenated texts can be split and encoded independently."""
        is_start = _word_start_mask(data, text_offsets)
        if self._adds_space:
            # A piece can contain several spaces, and U+2581 (last byte 0x81) is treated as a space.
            previous_bytes = np.frombuffer(data, np.uint8)
            is_start[1:] &= (previous_bytes != 0x20) & (previous_bytes != 0x81)
        return is_start

    def token_bytes(self) -> pa.Array:
        """Return the bytes that each token id decodes to. Only valid for a lossless tokenizer."""
        return self._kept(
            "token_bytes",
            lambda: _token_bytes(self._library, self._shared.value["definition"]),
        )

    def token_sizes(self) -> np.ndarray:
        return self._kept(
            "token_sizes", lambda: pc.binary_length(self.token_bytes()).to_numpy()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct words, encoding any cache misses."""
        cache = self._kept("words", dict)
        ids = pa.array(list(map(cache.get, to_utf8_bytes(words))), pa.large_binary())
        misses = to_utf8_bytes(words.filter(ids.is_null()))
        new_ids, offsets = (
            self._encode_together(misses)
            if self.keeps_every_byte
            else self._encode_each(misses)
        )
        new_ids = _to_binary_array(new_ids, 4 * offsets)
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(len(cache) + len(misses) - self._remembered_words, len(cache))
        ):
            cache.popitem()
        cache.update(
            itertools.compress(
                zip(misses, to_utf8_bytes(new_ids)),
                (len(w) <= _MAX_CACHED_WORD_BYTES for w in misses),
            )
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words and split the result by byte length. Twice as fast as ``_encode_each``."""
        data = b"".join(words)
        offsets = sizes_to_offsets(list(map(len, words)))
        split_mask = ~self.word_starts(data, offsets)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_RUN == 0
        )
        ids, _ = self._encode_each(
            to_utf8_bytes(_to_binary_array(data, offsets[split_mask]))
        )
        sizes = self.token_sizes()[ids]
        # Lengths can differ: out-of-vocabulary bytes are dropped, and SentencePiece turns U+2581 into a space.
        if sizes.sum() != len(data):
            return self._encode_each(words)
        return ids, np.searchsorted(sizes_to_offsets(sizes), offsets)

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._kept(
            "encode",
            lambda: _load_encoder(
                self._library, self._shared.value["definition"], self._adds_space
            ),
        )
        ids, counts = [np.empty(0, "<u4")], []
        for rows in slice_by_weight(list(map(len, texts)), _BYTES_PER_CALL):
            encoded = encode([text.decode() for text in texts[rows]])
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), "<u4"))
            counts += map(len, encoded)
        return np.concatenate(ids), sizes_to_offsets(counts)

    def _kept(self, key: str, factory: Callable):
        cache = self._shared.value
        if key not in cache:
            cache[key] = factory()
        return cache[key]


def _load_encoder(
    library: str, definition: bytes, strip_prefix_space: bool
) -> Callable[[list[str]], list[list[int]]]:
    """Return a function that encodes texts to token ids, single-threaded because each task has one core."""
    if library == "sentencepiece":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        if strip_prefix_space:
            # Prepend a newline so the prefix space can't merge with the text. Each is one token, so drop the first two.
            return lambda texts: [
                ids[2:]
                for ids in processor.encode(
                    ["\n" + text for text in texts], num_threads=1
                )
            ]
        return lambda texts: processor.encode(texts, num_threads=1)

    import tokenizers

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _token_bytes(library: str, definition: bytes) -> pa.Array:
    if library == "sentencepiece":
        bytes_by_id = [
            piece.replace("\u2581", " ").encode()
            for piece in _load_sentencepiece_vocab(definition)
        ]
        byte_fallback = {b"<0x%02X>" % byte: bytes([byte]) for byte in range(256)}
        return pa.array(
            [byte_fallback.get(piece, piece) for piece in bytes_by_id],
            pa.large_binary(),
        )
    parsed = json.loads(definition)
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
    )
    bytes_by_id = {
        token["id"]: token["content"].encode() for token in parsed["added_tokens"]
    }
    for token, token_id in parsed["model"]["vocab"].items():
        bytes_by_id.setdefault(
            token_id, token.translate(byte_decoder).encode("latin-1", "replace")
        )
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def _load_sentencepiece_vocab(definition: bytes) -> list[str]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return [
        processor.id_to_piece(token_id)
        for token_id in range(processor.get_piece_size())
    ]


def _is_wordwise_sentencepiece(definition: bytes) -> bool:
    """Return whether a SentencePiece model encodes any text losslessly, with no piece spanning a word boundary."""
    pieces = _load_sentencepiece_vocab(definition)
    spans_boundary = any(
        re.search("[^\u2581]\u2581|\n|[A-Za-z][.,]", piece) for piece in pieces
    )
    return (
        _PLAIN_NORMALISER in definition
        and {"\u2581", "<0x0A>"} <= set(pieces)
        and not spans_boundary
    )


def _strip_special_tokens(definition: bytes) -> bytes:
    parsed = json.loads(definition)
    regular_tokens = [token for token in parsed["added_tokens"] if not token["special"]]
    return json.dumps(parsed | {"added_tokens": regular_tokens}).encode()


def _get_preprocessing_steps(definition: dict) -> list[dict]:
    """Return a BPE model's preprocessing steps, or [] if dropout or an added token could make encoding context-dependent."""
    for token in definition["added_tokens"]:
        is_context_sensitive = any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        if is_context_sensitive or not re.fullmatch(r"<[^\s.,]+", token["content"]):
            return []
    if definition["model"].get("type") != "BPE" or definition["model"].get("dropout"):
        return []
    stages = [
        (definition[name], f"{name.replace('_', '')}s")
        for name in ("normalizer", "pre_tokenizer")
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _word_start_mask(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a word starts in the concatenated texts."""
    byte_classes = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = ((byte_classes[:-1] & _GAP) > 0) & (
        (byte_classes[1:] & _VISIBLE) > 0
    )
    # Trailing whitespace can't start a word, since the next character belongs to another text.
    is_start[text_offsets - 1] = False
    is_start[1:-1] |= ((byte_classes[:-1] & _LETTER) > 0) & (
        (byte_classes[1:] & _STOP) > 0
    )
    return is_start


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
