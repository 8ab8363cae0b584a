"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two pieces. Each prefix of a text therefore has
a unique last piece: of all pieces that end there, the one compatible with the last piece of the
preceding prefix. The encoder fills this dynamic programming table from Aho-Corasick matches, then
backtracks to recover the token ids.
"""

import re
from array import array
from functools import cached_property
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from flapboard.llm.piece_models import SPACE_MARK, byte_ids, read_model, text_pieces
from flapboard.llm.ragged import Ragged
from flapboard.llm.tasks import Columns, with_computed_columns, sanitize_text

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_BYTES = 48
_PAIR_CACHE_SIZE = 1 << 18
_SLICE_BYTES = 1 << 19


def encode_texts(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    The model is loaded on the driver, by default from ``$TOKENIZER_DIR``. Null and empty texts have
    no ids. All rows are kept, including duplicates, and an existing ``ids`` column is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_model(model_path)))

    def encode(texts: pa.Array) -> Columns:
        return [encoder.value.encode(texts).to_lists()]

    return with_computed_columns(
        docs, sanitize_text(text), encode, "ids array<int>", _SLICE_BYTES
    )


def decode_ids(
    df: DataFrame, model_path: str | None = None, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each list of token ids.

    Null and empty lists decode to an empty string. Null and out-of-range ids decode as the unknown
    token, and each invalid UTF-8 byte becomes U+FFFD. An existing ``decoded`` column is replaced.
    """
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(read_model(model_path)))

    def decode(id_lists: pa.Array) -> Columns:
        return [decoder.value.decode(id_lists)]

    return with_computed_columns(
        df, col(ids).cast("array<int>"), decode, "decoded string", _SLICE_BYTES
    )


def round_trip_texts(
    docs: DataFrame, model_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one Python worker instead of two."""
    model = read_model(model_path)
    codec = docs.sparkSession.sparkContext.broadcast((Encoder(model), Decoder(model)))

    def round_trip(texts: pa.Array) -> Columns:
        encoder, decoder = codec.value
        ids = encoder.encode(texts).to_lists()
        return ids, decoder.decode(ids)

    return with_computed_columns(
        docs,
        sanitize_text(text),
        round_trip,
        "ids array<int>, decoded string",
        _SLICE_BYTES,
    )


class Encoder:
    """BPE encoder holding a vocabulary and merge ranks. Workers build other lookups lazily."""

    def __init__(self, model: SentencePieceProcessor):
        self._ids = {piece: token_id for token_id, piece in text_pieces(model).items()}
        self._ranks = {
            piece: -model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        self._byte_ids = byte_ids(model)
        self._words: dict[bytes, bytes] = {}
        self._pairs: dict[tuple[str, str], bool] = {}
        self._histories: dict[str, list[tuple[float, str, str]]] = {"": [(inf, "", "")]}

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text, splitting it into cacheable words at boundaries no piece can span."""
        data, offsets = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        lengths = np.diff(offsets)
        data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
        offsets = Ragged.of_counts(data, lengths + (lengths > 0)).offsets

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(data, boundaries).to_binaries().dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._words.get(word) or self._encode_word(word) for word in distinct_words
        ]
        ids, byte_offsets = Ragged.of_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        for cache, limit in (
            (self._words, _WORD_CACHE_SIZE),
            (self._pairs, _PAIR_CACHE_SIZE),
        ):
            if len(cache) > limit:
                cache.clear()
        return Ragged(
            ids.view(np.int32), byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _encode_word(self, word_bytes: bytes) -> bytes:
        """Return a word's token ids as packed 32-bit integers."""
        word = word_bytes.decode()
        pair_cache = self._pairs
        last_pieces = [""] * (len(word) + 1)
        for index, piece in self._automaton.iter(word):
            if not last_pieces[index + 1]:
                pair = last_pieces[index + 1 - len(piece)], piece
                if (is_compatible := pair_cache.get(pair)) is None:
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    last_pieces[index + 1] = piece

        ids, end = array("i"), len(word)
        while end:
            if piece := last_pieces[end]:
                ids.append(self._ids[piece])
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                )
            end -= len(piece) or 1
        packed = ids[::-1].tobytes()
        if len(word_bytes) <= _MAX_CACHED_WORD_BYTES:
            self._words[word_bytes] = packed
        return packed

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no merge across their boundary takes priority.

        Rank ties are broken by the leftmost merge. ``left`` is empty at the start of a word.
        """
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_edge), (right_rank, right_edge, _) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = (
                self._ranks.get(left_edge + right_edge, inf) if left else inf
            )
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return right_edge == right
            if left_rank <= right_rank:
                left_rank, _, left_edge = next(left_steps)
            else:
                right_rank, right_edge, _ = next(right_steps)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each merge step of a piece."""
        symbols, steps = list(piece), []
        while piece not in self._histories:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            best_rank = min(ranks, default=inf)
            steps.append((best_rank, symbols[0], symbols[-1]))
            if best_rank == inf:
                self._histories[piece] = steps
            else:
                index = ranks.index(best_rank)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return self._histories[piece]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that never occur within a piece or a UTF-8 character."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            separable[pair] = False
        return separable.ravel()


class Decoder:
    """Decoder backed by a lookup table from token id to bytes."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = text_pieces(model)
        self._unknown = model.unk_id()
        surfaces = [pieces.get(token_id, "").encode() for token_id in range(len(model))]
        self._opens_word = [surface.startswith(b" ") for surface in surfaces]
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        for byte, token_id in enumerate(byte_ids(model)):
            surfaces[token_id] = bytes([byte])
        self._surfaces = Ragged.of_bytes(pa.array(surfaces))

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids, stripping the leading space added by encoding."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._opens_word)), ids, self._unknown)
        data, byte_offsets = self._surfaces.take(ids)
        rows = Ragged.of_counts(
            ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        # A control token has no text, but the bytes on either side of it are decoded separately.
        control_indices = np.flatnonzero(np.diff(byte_offsets) == 0)
        splits_by_row = Ragged(
            byte_offsets[control_indices],
            np.searchsorted(control_indices, rows.offsets),
        ).rows()
        texts = []
        for (start, end), splits in zip(
            pairwise(byte_offsets[rows.offsets]), splits_by_row, strict=True
        ):
            if start < end:
                start += self._opens_word[
                    ids[np.searchsorted(byte_offsets, start, "right") - 1]
                ]
            segments = pairwise([start, *splits[splits > start], end])
            texts.append(
                "".join(
                    _decode_utf8(data[low:high].tobytes()) for low, high in segments
                )
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
