"""Load byte-level BPE tokenizer files and pre-tokenize texts into independently encoded pieces.

A piece is a contraction such as ``'ll``; a run of letters, digits or symbols with an optional
leading space; a run of whitespace; or a special token. Pieces repeat so often that applying BPE
merges once per distinct piece provides most of the speedup in token counting and encoding.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.text_batches import TEXT_TERMINATOR, SPACE, cut, concat_texts
from orderloom.storage.files import FileSystem

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Limits on entry count and piece size keep each Python worker's cache within about 100 MB.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32

_UNSEEN, _LETTER, _DIGIT, _SIGN, _WHITE, _BORDER = range(6)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Printable bytes map to themselves in the vocabulary; the rest map to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_char_class_cache = np.full(0x110000, _UNSEEN, np.uint8)


@dataclass(frozen=True)
class ByteLevelFile:
    """The contents of a ``tokenizers`` JSON file that defines a plain byte-level BPE tokenizer."""

    content: str

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "ByteLevelFile":
        """Read a tokenizer from any Spark-supported file system, by default ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER_FILE}"
        if os.path.exists(path):
            path = f"file://{os.path.abspath(path)}"
        content = FileSystem(spark, path).read_text(path)
        if not _is_plain_byte_level_bpe(json.loads(content)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(content)

    @cached_property
    def special_ids(self) -> dict[bytes, int]:
        """Map special tokens, which always encode as a single token, to their IDs."""
        added_tokens = json.loads(self.content)["added_tokens"]
        return {token["content"].encode(): token["id"] for token in added_tokens}

    @cached_property
    def merge_ranks(self) -> dict[tuple[str, str], int]:
        """Map symbol pairs to their BPE merge ranks. Lower ranks merge first."""
        merges = json.loads(self.content)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return {tuple(pair): rank for rank, pair in enumerate(pairs)}

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize texts and dictionary-encode the pieces.

        Return the distinct pieces, the sequence of piece indices, and each text's offset into that
        sequence. Every text ends with a ``TEXT_TERMINATOR`` piece.
        """
        data, offsets = concat_texts(texts)
        starts = np.append(self._piece_starts(data), len(data))
        encoded = cut(data, starts).dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False)
        return (
            distinct_pieces,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    def _piece_starts(self, data: bytes) -> np.ndarray:
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = _classify_bytes(data)
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        boundaries = []
        for delimiters in filter(None, ([TEXT_TERMINATOR], special_tokens)):
            for match in re.finditer(b"|".join(map(re.escape, delimiters)), data):
                char_classes[match.start() : match.end()] = _BORDER
                boundaries.append(match.start())
        is_start = np.append(True, char_classes[1:] != char_classes[:-1])
        is_start[boundaries] = True

        # Split off the last whitespace character before a run; if it is a space, prefix the run.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _WHITE) & (char_classes[1:] < _WHITE)
        )
        is_start[last_whitespace + 1] = byte_values[last_whitespace] != SPACE
        while (is_continuation_byte := byte_values[last_whitespace] >> 6 == 2).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(byte_values == ord("'"))
        apostrophes = apostrophes[
            is_start[apostrophes] & (char_classes[apostrophes] == _SIGN)
        ]
        for suffix in _CONTRACTIONS:
            match = apostrophes
            for offset, letter in enumerate(suffix, 1):
                match = match[
                    (byte_values[match + offset] == letter)
                    & (char_classes[match + offset] == _LETTER)
                ]
            is_start[match + 1] = False
            is_start[match + 1 + len(suffix)] = True
        return np.flatnonzero(is_start)


class PieceCache(dict):
    """A bounded cache of ``compute`` results. It never evicts, as frequent pieces appear early."""

    def __init__(self, compute: Callable[[bytes], object], initial_entries: dict):
        super().__init__(initial_entries)
        self.compute = compute

    def of(self, pieces: Iterable[bytes]) -> list:
        return [self[piece] for piece in pieces]

    def __missing__(self, piece: bytes):
        value = self.compute(piece)
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = value
        return value


def symbols_of(piece: bytes) -> str:
    """Convert a piece to the vocabulary's alphabet, one character per byte."""
    return piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    translation_table = _classify_code_points(np.arange(128)).tobytes() + bytes(
        [_UNSEEN] * 127 + [_BORDER]
    )
    char_classes = np.frombuffer(bytearray(data.translate(translation_table)), np.uint8)
    non_ascii_indices = np.flatnonzero(char_classes == _UNSEEN)
    non_ascii_chars = (
        np.frombuffer(data, np.uint8)[non_ascii_indices].tobytes().decode()
    )
    code_points = np.frombuffer(non_ascii_chars.encode("utf-32-le"), "<u4")
    char_classes[non_ascii_indices] = np.repeat(
        _classify_code_points(code_points),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points, probing ``tokenizers`` on cache misses as Unicode versions differ."""
    for code_point in np.unique(code_points[_char_class_cache[code_points] == _UNSEEN]):
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "1": _DIGIT, "!": _SIGN, "\t": _WHITE}
        _char_class_cache[code_point] = next(
            char_class
            for probe, char_class in probes.items()
            if len(pre_tokenize(probe + chr(code_point))) == 1
        )
    return _char_class_cache[code_points]
