"""SentencePiece encoding and decoding as column functions, through the ``transducers`` of a trained model."""

import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from motionfeed.llm.arrays import (
    counts_to_offsets,
    chunk_by_weight,
    concat_ranges,
    mark_run_starts,
    to_list_array,
    to_struct_array,
)
from motionfeed.llm.frames import batch_udf
from motionfeed.llm.transducers import (
    END_MARKER,
    Lexicon,
    BpeAcceptor,
    Normalizer,
    build_longest_match_pattern,
)
from motionfeed.llm.words import from_bytes, to_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# Each distinct word of a batch is solved once, so large batches pay.
_BATCH_BYTES = 4 * 2**20
_LATTICE_BYTES = 2**16

# What a unigram model charges for an unknown character beyond its rarest piece, and for a user-defined piece.
_UNKNOWN_PENALTY = 10
_USER_DEFINED_WEIGHT = 0.1


@dataclass(frozen=True)
class Tokenizer:
    """A compiled model. It gives the ids that the SentencePiece library gives.

    A null or empty text has no ids. No control ids are added, and their names in a text are ordinary text.
    """

    normalizer: Normalizer
    lexicon: Lexicon
    weights: np.ndarray
    merge_order: BpeAcceptor | None
    splits_at_spaces: bool
    never_merged: bytes
    unknown: int
    byte_ids: np.ndarray
    spellings: pa.BinaryArray
    is_spoken: np.ndarray
    loses_space_if_first: np.ndarray

    def encode(self, text: Column | str = "text") -> Column:
        """Return the ids of a text."""
        return batch_udf(self.encode_batch, "array<int>", _BATCH_BYTES)(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Return the text of ids. Null or foreign ids read as unknown, and each stray byte as U+FFFD."""
        return batch_udf(self.decode_batch, "string")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        data, origins = to_bytes(self.normalizer.apply(texts))
        # If no piece reaches from one word into the next, the transducer is in its start state between them.
        is_edge = np.zeros(len(data) + 1, bool)
        is_edge[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & self.splits_at_spaces
        )
        is_edge[origins] = True
        if self.never_merged:
            symbols = re.compile(self.never_merged)
            for text in pairwise(origins.tolist()):
                for start, end in (
                    symbol.span() for symbol in symbols.finditer(data.data, *text)
                ):
                    is_edge[start:end] = False
                    is_edge[start] = is_edge[end] = True
        edges = np.flatnonzero(is_edge)
        words = from_bytes(data, edges).dictionary_encode()
        parts = list(
            chunk_by_weight(
                pc.binary_length(words.dictionary).to_numpy(), _LATTICE_BYTES
            )
        ) or [(0, 0)]
        spelled = pa.concat_arrays(
            self._spell(words.dictionary[start:end]) for start, end in parts
        ).take(words.indices)
        return to_list_array(
            spelled.values, spelled.offsets.to_numpy()[np.searchsorted(edges, origins)]
        )

    def decode_batch(self, lists: pa.ListArray) -> pa.Array:
        """Run the transducers backwards. In that direction there is only one path."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spellings)), ids, self.unknown)
        is_spoken = self.is_spoken[ids]
        ids = ids[is_spoken]
        offsets = counts_to_offsets(is_spoken)[
            counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ]
        data, edges = to_bytes(self.spellings.take(ids))
        texts = []
        for first, end in pairwise(offsets.tolist()):
            skipped = first < end and self.loses_space_if_first[ids[first]]
            texts.append(
                _decode_utf8_lossy(data[edges[first] + skipped : edges[end]].tobytes())
            )
        return pa.array(texts, pa.string())

    def _spell(self, words: pa.Array) -> pa.ListArray:
        data, origins = to_bytes(words, END_MARKER)
        lattice = self.lexicon.compose(data)
        path = lattice.shortest_path(
            self.weights, self.merge_order and self.merge_order.weigh
        )
        written = np.full(len(data), -1, np.int32)
        written[lattice.sources[path]] = lattice.pieces[path]
        fallbacks = path[lattice.pieces[path] == self.unknown]
        foreign = np.sort(
            concat_ranges(
                lattice.sources[fallbacks],
                lattice.targets[fallbacks] - lattice.sources[fallbacks],
            )
        )
        if len(self.byte_ids):
            written[foreign] = self.byte_ids[data[foreign]]
        else:
            written[foreign[~mark_run_starts(foreign - np.arange(len(foreign)))]] = -1
        return to_list_array(
            written[written >= 0], counts_to_offsets(written >= 0)[origins]
        )


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Compile a ``.model`` file, by default one in the folder ``TOKENIZER_DIR``. Executors need not have it."""
    return compile_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def compile_tokenizer(serialized_model: bytes) -> Tokenizer:
    """Compile a unigram or BPE model. User-defined pieces are not normalized, and BPE neither splits nor merges them."""
    model = ModelProto.FromString(serialized_model)
    Piece = ModelProto.SentencePiece
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    kinds = np.array([piece.type for piece in model.pieces])
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or Piece.UNUSED in kinds
        or any(" " in piece.piece for piece in model.pieces)
        or trainer.treat_whitespace_as_suffix
        or not spec.escape_whitespaces
    ):
        raise ValueError(
            "only unigram and BPE models with leading word marks and no disabled pieces work"
        )
    names = [piece.piece.replace("▁", " ") for piece in model.pieces]
    scores = np.array([piece.score for piece in model.pieces])
    is_normal = kinds == Piece.NORMAL
    pieces = {names[number]: number for number in np.flatnonzero(is_normal).tolist()}
    unknown = kinds.tolist().index(Piece.UNKNOWN)
    user_defined = {
        names[number]: number
        for number in np.flatnonzero(kinds == Piece.USER_DEFINED).tolist()
    }
    if trainer.model_type == TrainerSpec.BPE:
        merge_order = BpeAcceptor(pieces, scores)
        pieces, weights = merge_order.reachable, np.ones(len(names))
    else:
        merge_order = None
        weights = np.where(
            is_normal, -scores, _UNKNOWN_PENALTY - scores[is_normal].min()
        )
        weights[kinds == Piece.USER_DEFINED] = _USER_DEFINED_WEIGHT
    pieces = pieces | user_defined
    verbatim = build_longest_match_pattern(
        model.pieces[number].piece for number in user_defined.values()
    )
    spellings = [
        bytes([int(name[1:-1], 16)]) if kind == Piece.BYTE else name
        for name, kind in zip(names, kinds)
    ]
    spellings[unknown] = trainer.unk_surface
    trims_first = spec.add_dummy_prefix or spec.remove_extra_whitespaces
    return Tokenizer(
        normalizer=Normalizer(
            spec.precompiled_charsmap,
            verbatim,
            spec.remove_extra_whitespaces,
            spec.add_dummy_prefix,
        ),
        lexicon=Lexicon(pieces, unknown),
        weights=weights,
        merge_order=merge_order,
        splits_at_spaces=not any(" " in piece.lstrip(" ") for piece in pieces),
        never_merged=build_longest_match_pattern(user_defined if merge_order else ()),
        unknown=unknown,
        byte_ids=np.flatnonzero(kinds == Piece.BYTE),
        spellings=pa.array(spellings, pa.binary()),
        is_spoken=kinds != Piece.CONTROL,
        loses_space_if_first=np.array(
            [trims_first and name.startswith(" ") for name in names]
        ),
    )


def tokenize_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``n_tokens``, without a shuffle.

    ``round_trip`` says whether decoding the ids gives the text back. It does not where the model normalizes
    the text, and a literal ▁ always comes back as a space.
    """

    def there_and_back(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode_batch(texts)
        round_trip = pc.equal(tokenizer.decode_batch(ids), texts.fill_null(""))
        return to_struct_array(
            ids=ids, n_tokens=ids.value_lengths(), round_trip=round_trip
        )

    tokenize = batch_udf(
        there_and_back,
        "struct<ids: array<int>, n_tokens: long, round_trip: boolean>",
        _BATCH_BYTES,
    )
    return docs.select(
        "doc_id", tokenize(F.make_valid_utf8("text")).alias("tokens")
    ).select("doc_id", "tokens.*")


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
