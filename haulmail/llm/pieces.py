"""SentencePiece encoding and decoding, with ids that match the ``sentencepiece`` library.

Texts are split at boundaries that no piece can span. The segments are deduplicated per block, so
each goes through the Viterbi search in `piece_lattice` once. Unigram models weight paths by piece
score. BPE scores rank merges instead, so BPE paths are constrained by `piece_merges`.
"""

import codecs
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import sentencepiece_model_pb2 as model_format

from haulmail.llm.automaton import build_automaton
from haulmail.llm.blocks import with_text_columns
from haulmail.llm.piece_lattice import Lattice
from haulmail.llm.piece_merges import MergeRules
from haulmail.llm.ragged import Ragged, lengths_to_offsets

# Large blocks are more efficient because each distinct segment is searched once per block.
_BLOCK_BYTES = 1 << 21
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A unigram or BPE model loaded from a ``.model`` file. Executors do not need the file.

    Models that use character normalization, whitespace suffixes or user-defined pieces are rejected.
    """

    def __init__(self, path: str) -> None:
        spec = model_format.ModelProto.FromString(Path(path).read_bytes())
        _check_supported(spec)
        self._adds_prefix = spec.normalizer_spec.add_dummy_prefix
        self._squeezes_spaces = spec.normalizer_spec.remove_extra_whitespaces

        texts = [
            entry.piece.replace(_SPACE_MARK, " ") if entry.type == entry.NORMAL else ""
            for entry in spec.pieces
        ]
        self._lattice = _lattice(spec, texts)
        self._opens_word = np.array([text.startswith(" ") for text in texts])
        surfaces = [text.encode() for text in texts]

        # Never split between two bytes that are adjacent within a piece or a UTF-8 character.
        self._stick_together = np.zeros((256, 256), bool)
        self._stick_together[:, 0x80:0xC0] = True
        left_bytes, right_bytes = (
            b"".join(s[span] for s in surfaces) for span in (slice(-1), slice(1, None))
        )
        self._stick_together[list(left_bytes), list(right_bytes)] = True

        self._byte_ids = (
            np.zeros(256, np.int64) if spec.trainer_spec.byte_fallback else None
        )
        surfaces[self._lattice.unknown] = spec.trainer_spec.unk_surface.encode()
        for piece_id, entry in enumerate(spec.pieces):
            if entry.type == entry.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self._byte_ids[byte], surfaces[piece_id] = piece_id, bytes([byte])
        self._surfaces = Ragged.of_bytes(pa.array(surfaces))

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids."""
        data = Ragged.of_bytes(self._normalized(texts))
        is_boundary = np.ones(len(data.values) + 1, bool)
        is_boundary[1:-1] = ~self._stick_together[data.values[:-1], data.values[1:]]
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments, segment_indices = Ragged(data.values, boundaries).deduplicated()
        ids = (
            self._encode_parts(segments)
            .take(segment_indices)
            .joined(np.searchsorted(boundaries, data.offsets))
        )
        if self._byte_ids is not None:
            return ids
        is_unknown = ids.values == self._lattice.unknown
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[ids.offsets] = False
        return ids.where(~(is_unknown & follows_unknown[:-1]))

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of piece ids to text."""
        in_vocab = (ids.values >= 0) & (ids.values < self._surfaces.size)
        ids = Ragged(np.where(in_vocab, ids.values, self._lattice.unknown), ids.offsets)
        ids = ids.where((self._surfaces.lengths > 0)[ids.values])
        data = self._surfaces.take(ids.values).joined(ids.offsets)

        prefix_lengths = np.zeros(ids.size, np.int64)
        if self._adds_prefix or self._squeezes_spaces:
            non_empty_rows = np.flatnonzero(ids.lengths)
            prefix_lengths[non_empty_rows] = self._opens_word[
                ids.values[ids.offsets[non_empty_rows]]
            ]
        codecs.register_error("each_byte", lambda error: ("�", error.start + 1))
        return [
            data.row(index)[prefix_length:].tobytes().decode(errors="each_byte")
            for index, prefix_length in enumerate(prefix_lengths)
        ]

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(texts, "  +", " ")
            texts = pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), " " + _SPACE_MARK)
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if not self._adds_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )

    def _encode_parts(self, segments: Ragged) -> Ragged:
        pieces, sizes = self._lattice.best_paths(segments)
        ids = np.repeat(pieces.astype(np.int32), sizes)
        is_piece_start = np.zeros(len(ids), bool)
        is_piece_start[lengths_to_offsets(sizes)[:-1]] = True
        if self._byte_ids is not None:
            fallback_pos = np.flatnonzero(ids == self._lattice.unknown)
            ids[fallback_pos], is_piece_start[fallback_pos] = (
                self._byte_ids[segments.values[fallback_pos]],
                True,
            )
        return Ragged(ids, segments.offsets).where(is_piece_start)


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False, keep_text: bool = False
) -> DataFrame:
    """Tokenize each full text and add ``n_tokens`` and ``token_ids``, without a shuffle.

    No BOS or EOS token is added, and null and empty texts have no tokens. With `verify`, the ids
    are also decoded, and ``round_trip`` indicates whether the result matches the input. Each input
    row produces one output row, and existing columns with the same names are replaced.
    """

    def encode(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        ids = model.encode(texts)
        checks = (
            [pc.equal(pa.array(model.decode(ids), pa.string()), texts)]
            if verify
            else []
        )
        return [ids.lengths, ids.to_lists(), *checks]

    schema = "n_tokens bigint, token_ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return with_text_columns(docs, encode, schema, keep_text, _BLOCK_BYTES)


def decode_pieces(
    df: DataFrame, model: PieceModel, output_col: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` to text, adding or replacing `output_col`.

    A null or empty list decodes to an empty string. Null ids and control tokens are skipped,
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    rows_per_block = 256

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        blocks = (
            id_lists.slice(offset, rows_per_block)
            for offset in range(0, len(id_lists), rows_per_block)
        )
        texts = [
            text for block in blocks for text in model.decode(Ragged.of_lists(block))
        ]
        return pa.array(texts, pa.string())

    return df.withColumn(output_col, decode(array_compact("token_ids")))


def _check_supported(spec: "model_format.ModelProto") -> None:
    trainer = spec.trainer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or spec.normalizer_spec.precompiled_charsmap
        or spec.denormalizer_spec.precompiled_charsmap
        or not spec.normalizer_spec.escape_whitespaces
        or any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in spec.pieces
        )
    ):
        raise ValueError(
            "only plain unigram and BPE models with identity normalization work here"
        )


def _lattice(spec: "model_format.ModelProto", texts: list[str]) -> Lattice:
    scores = np.array([entry.score for entry in spec.pieces])
    unknown_id = next(
        i for i, entry in enumerate(spec.pieces) if entry.type == entry.UNKNOWN
    )
    valid_ids = [piece_id for piece_id, text in enumerate(texts) if text]
    rules = None
    if spec.trainer_spec.model_type == spec.trainer_spec.BPE:
        rules = MergeRules(
            texts, {texts[piece_id]: -float(scores[piece_id]) for piece_id in valid_ids}
        )
        valid_ids, scores = list(filter(rules.can_arise, valid_ids)), np.zeros(
            len(texts)
        )
    else:
        scores[unknown_id] = scores[valid_ids].min() - _UNKNOWN_PENALTY
    automaton = build_automaton(
        {texts[piece_id].encode(): piece_id for piece_id in valid_ids}
    )
    sizes = np.array([len(text.encode()) for text in texts])
    return Lattice(automaton, sizes, scores, unknown_id, rules)
