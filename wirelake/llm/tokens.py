"""Token ids of whole texts by public tokenizer files, fast on texts that repeat their words.

Texts are cut where no token can cross. Each distinct piece is then encoded once and its ids are
joined back by position, so the cost of a tokenizer follows the distinct words of a text.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wirelake.llm.token_rollups import SPLIT

SLICE_BYTES = 8 << 20

_BYTES = np.arange(256)
_ASCII_LETTER = np.isin(_BYTES, [*range(65, 91), *range(97, 123)])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``max_bytes`` together: first row, UTF-8 bytes, and where each text begins and the last ends.

    A longer text makes a slice of its own; null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        part = texts.slice(row, stop - row)
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield row, data, offsets - offsets[0]
        row = stop


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], starts[i] + 1, ...``, ``lengths[i]`` of them, for every ``i`` in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceTable:
    """The ids of distinct pieces, encoded once by ``encode`` (strings to id lists) and remembered.

    The table starts anew when it holds more than ``most`` ids, which bounds its memory: a million take
    some 60 MB.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int):
        self._encode = encode
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._starts = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, pieces: list[str]) -> None:
        found = self._encode(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._numbers.update(zip(pieces, range(len(self._numbers), len(self._numbers) + len(pieces)), strict=True))
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.int32, lengths.sum())])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of ``data`` that begin at ``cuts``, and where each piece's ids begin (and the last end)."""
        if not len(cuts):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        if len(self._ids) > self.most:
            self._forget()
        bounds = pa.py_buffer(np.append(cuts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(cuts), bounds, pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        self._learn([p for p in distinct if p not in self._numbers])
        codes = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        starts = self._starts[codes]
        lengths = self._starts[codes + 1] - starts
        return self._ids[expand(starts, lengths)], np.concatenate(([0], np.cumsum(lengths)))


class TextTokenizer:
    """Token ids of texts; subclasses say where texts may be cut and how pieces are encoded."""

    _open: dict[tuple[type, str], TextTokenizer] = {}
    known_ids = 2_000_000

    def __init__(self, path: str):
        self.table = PieceTable(self.encode_pieces, self.known_ids)

    @classmethod
    def of(cls, path: str) -> TextTokenizer:
        """The tokenizer of a file, opened once per Python worker."""
        if (cls, path) not in cls._open:
            cls._open[cls, path] = cls(path)
        return cls._open[cls, path]

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the tokens stand for, joined, and where each token ends in them."""
        spelled = self.token_bytes.take(pa.array(ids))
        ends = np.frombuffer(spelled.buffers()[1], np.int64)[1 : len(ids) + 1]
        return np.frombuffer(spelled.buffers()[2] or b"", np.uint8)[: ends[-1] if len(ids) else 0], ends

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def may_cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For every byte but the first, whether no token can hold both it and the one before."""
        raise NotImplementedError

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts (see :func:`byte_slices`), and where each text's begin (and the last end)."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.may_cut(data, bounds)
        cut[bounds] = True
        cuts = np.flatnonzero(cut[:-1])
        ids, starts = self.table.encode(data, cuts)
        return ids, starts[np.searchsorted(cuts, bounds)]


# Byte-level vocabularies write these bytes as the characters of their numbers, the others as U+0100, U+0101, ...
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in _SHOWN)}
_PLAIN_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def _as_written(word: str) -> str:
    """The word in the characters of a byte-level vocabulary."""
    return word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(_HIDDEN)


def _after_letter(data: np.ndarray) -> np.ndarray:
    """For every byte but the first, whether the character before is a letter of A-Z, a-z or U+00C0 to U+00FF."""
    before = data[:-1]
    letter = _ASCII_LETTER[before]
    letter[1:] |= (data[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    return letter


_MARK = np.isin(_BYTES, [*b"!\"#$%&'()*+,-./:;<=>?@[]^_`{}~\\"])


class WordTokenizer(TextTokenizer):
    """A tokenizer file whose tokens lie within runs of letters or of other characters, and drop white space.

    Texts are cut before blanks and line feeds and between a letter and a mark after it; ``|``
    doesn't count, so that special tokens such as ``<|endoftext|>`` stay whole.
    """

    known_ids = 5_000_000

    def __init__(self, path: str):
        super().__init__(path)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        plain, whole = self.tokenizer.model.tokenize, self.tokenizer.encode
        found = []
        for piece in pieces:
            word = piece.replace("\n", " ", 1)
            if _PLAIN_WORD.fullmatch(word):  # needs no splitting, and no normalising but lower case
                found.append([token.id for token in plain(_as_written(word.removeprefix(" ").lower()))])
            else:
                found.append(whole(piece, add_special_tokens=False).ids)
        return found

    def may_cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        after = data[1:]
        return (after == 32) | (after == 10) | (_MARK[after] & _after_letter(data))


class ByteTokenizer(TextTokenizer):
    """A byte-level tokenizer given as ranks: lines of a token in base 64 and its id.

    The strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        spelled = dict.fromkeys(range(max(ranks.values()) + 1), b"") | {rank: token for token, rank in ranks.items()}
        self.token_bytes = pa.array(spelled.values(), pa.large_binary())

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, ends = data.tobytes(), bounds.tolist()
        spans = zip(ends, ends[1:], strict=False)
        found = [np.array(self.encoding.encode_ordinary(text[a:b].decode()), np.int32) for a, b in spans]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.cumsum([0, *map(len, found)])


class PieceTokenizer(TextTokenizer):
    """A SentencePiece model of type BPE that turns blanks into markers and leaves texts as they are.

    Texts are cut wherever no piece of the vocabulary holds both neighbours, as before a marker that
    follows a word. Texts must come with the blank that the model puts before them.
    """

    def __init__(self, path: str):
        super().__init__(path)
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        pieces = [bytes([int(name[3:5], 16)]) if byte else name.replace("\u2581", " ").encode() for name, byte in names]
        self.token_bytes = pa.array(pieces, pa.large_binary())
        self._joined = np.zeros((256, 256), bool)
        for piece in pieces:
            self._joined[list(piece[:-1]), list(piece[1:])] = True
        if self._joined[10].any() or self._joined[:, 10].any():
            raise ValueError(f"{path} has pieces with line feeds, which have to separate words")
        self._joined[:, 0x80:0xC0] = True  # the later bytes of a character
        self._joined[0x81] = self._joined[32, 0xE2] = True  # the marker itself, written in a text

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The line feed in front keeps the model from adding a marker; its two ids are taken off again."""
        return [ids[2:] for ids in self.model.encode(["\n" + piece for piece in pieces], num_threads=1)]

    def may_cut(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return ~self._joined[data[:-1], data[1:]]
