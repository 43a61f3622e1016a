"""Byte-level BPE vocabularies, and splitting of texts into independently encodable chunks."""

import base64
import json
import os
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import numpy as np

from clickloom.llm import arrays
from clickloom.llm.texts import Texts

# Pre-tokenization pattern. Merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Byte-to-Unicode mapping: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_INVISIBLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_INVISIBLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}


def bytes_to_token(data: bytes) -> str:
    """Encode bytes as a token string with one visible character per byte."""
    return data.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def token_to_bytes(token: str) -> bytes:
    """Decode a token string to bytes; the inverse of `bytes_to_token`."""
    return token.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of the file `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's content, serialized with the tasks so executors do not need the file."""

    content: bytes = field(repr=False)

    # Whether a pre-tokenized piece that is already in the vocabulary skips BPE merging.
    takes_whole_pieces = False

    @staticmethod
    def read(path: str | Path) -> "Vocabulary":
        """Read a `.tiktoken` rank file or a byte-level `.json` file from the tokenizers library."""
        path = Path(path)
        formats = {".tiktoken": _RankFile, ".json": _TokenizerFile}
        if path.suffix not in formats:
            raise ValueError(
                f"{path.name} is neither a .tiktoken nor a .json vocabulary"
            )
        vocabulary = formats[path.suffix](path.read_bytes())
        if not vocabulary.ids().keys() >= set(bytes_to_token(bytes(range(256)))):
            raise ValueError(f"{path.name} does not have a token for every byte")
        return vocabulary

    def ids(self) -> dict[str, int]:
        """Return the id of each ordinary token, keyed by its token string."""
        raise NotImplementedError

    def merges(self) -> list[tuple[str, str]]:
        """Return the merge rules as pairs of token strings, lowest rank first."""
        raise NotImplementedError

    def special_ids(self) -> dict[str, int]:
        """Return the id of each special token, keyed by its text."""
        return {}


class _RankFile(Vocabulary):
    takes_whole_pieces = True

    def ids(self) -> dict[str, int]:
        entries = (line.split() for line in self.content.splitlines() if line)
        return {
            bytes_to_token(base64.b64decode(token)): int(rank)
            for token, rank in entries
        }

    def merges(self) -> list[tuple[str, str]]:
        """Derive merges, which rank files omit: two tokens merge at their concatenation's rank."""
        ranks = self.ids()
        splits = (
            (token[:split_index], token[split_index:])
            for token in sorted(ranks, key=ranks.get)
            for split_index in range(1, len(token))
        )
        return [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]


class _TokenizerFile(Vocabulary):
    def ids(self) -> dict[str, int]:
        return self._settings()["model"]["vocab"]

    def merges(self) -> list[tuple[str, str]]:
        pairs = self._settings()["model"]["merges"]
        return [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in pairs
        ]

    def special_ids(self) -> dict[str, int]:
        return {
            token["content"]: token["id"] for token in self._settings()["added_tokens"]
        }

    def _settings(self) -> dict:
        settings = json.loads(self.content)
        pre_tokenizer = settings.get("pre_tokenizer") or {}
        is_plain_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = settings.get("normalizer") or pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            not is_plain_byte_level
            or alters_text
            or settings["model"].get("ignore_merges")
        ):
            raise ValueError(
                "only plain byte-level BPE that leaves the text as it is can be read"
            )
        if any(
            set(token["content"]) & set(" ,.") for token in settings["added_tokens"]
        ):
            raise ValueError(
                "a special token must not hold a space, comma or full stop"
            )
        return settings


class Chunks(NamedTuple):
    """Dictionary-encoded chunks: values (`distinct`), indices (`numbers`) and per-text `bounds`."""

    distinct: list[str]
    numbers: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: Texts) -> Chunks:
    """Split texts between a visible character and a space, and between a-z and `,` or `.`.

    No match of the split pattern spans or looks ahead across such a boundary. Chunks are mostly
    single words, which repeat, so encoding each distinct chunk once saves most of the work.
    """
    data = texts.data
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == ord(" "))
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = arrays.to_binary_array(data, offsets).dictionary_encode()
    distinct = (
        encoded.dictionary.cast("large_string").to_numpy(zero_copy_only=False).tolist()
    )
    return Chunks(
        distinct, encoded.indices.to_numpy(), np.searchsorted(offsets, texts.bounds)
    )
