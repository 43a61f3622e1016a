"""Pre-tokenization and BPE merging in bounded memory, for chunks of any length.

Both steps need on the order of a hundred bytes of memory per input byte processed at once. Prose is
split into words beforehand, but an encoded blob, a script without spaces or a run of one character
can be megabytes long.
"""

import re
from collections.abc import Callable, Iterator

from tokenizers import Regex, normalizers

from clickloom.llm.vocabulary import bytes_to_token

# The number of new symbols per merge window, and of preceding symbols that are merged again.
WINDOW_SIZE = 1 << 15
_WINDOW_OVERLAP = 64

# The pre-tokenizer pattern, for text whose letters, digits and whitespace are all ASCII.
_ASCII_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# Maps each character class to an ASCII member that the pattern does not treat specially.
_CLASS_REPRESENTATIVES = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\n"}


class _AsciiClassMap(dict):
    """Maps code points to ASCII characters of the same Unicode class, as defined by `tokenizers`."""

    def __init__(self):
        super().__init__((code, chr(code)) for code in range(128))
        steps = [
            normalizers.Replace(Regex(pattern), char)
            for pattern, char in _CLASS_REPRESENTATIVES.items()
        ]
        self._classify = normalizers.Sequence(steps).normalize_str

    def __missing__(self, code: int) -> str:
        return self.setdefault(code, self._classify(chr(code)))


_ASCII_CLASS_MAP = _AsciiClassMap()


def pretokenize(chunk: str) -> Iterator[str]:
    """Lazily yield the pre-tokens of a chunk, encoded in the byte-level alphabet."""
    for match in _ASCII_PATTERN.finditer(chunk.translate(_ASCII_CLASS_MAP)):
        yield bytes_to_token(chunk[match.start() : match.end()].encode())


def merge_in_windows(
    piece: str,
    merge: Callable[[str], list[int]],
    window_size: int = WINDOW_SIZE,
    overlap: int = _WINDOW_OVERLAP,
) -> list[int]:
    """Apply `merge` to a piece in overlapping windows and return the token lengths.

    A token sequence is the correct merge result if and only if every adjacent pair is reproduced
    when merged in isolation. Each window therefore starts at one of the most recent tokens and is
    accepted if it reproduces that token. Otherwise it is retried with a larger overlap.
    """
    lengths = merge(piece[:window_size])
    for offset in range(window_size, len(piece), window_size):
        start, lookback = offset, overlap
        while True:
            while lengths and offset - start < lookback:
                boundary_token_length = lengths.pop()
                start -= boundary_token_length
            window_lengths = merge(piece[start : offset + window_size])
            if not lengths or window_lengths[0] == boundary_token_length:
                break
            lookback = 2 * (offset - start)
        lengths += window_lengths
    return lengths
