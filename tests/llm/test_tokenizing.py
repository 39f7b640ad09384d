import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from motionfeed.llm.queries import document_tokens
from motionfeed.llm.tokenizing import (
    DEFAULT_MODEL,
    compile_tokenizer,
    load_tokenizer,
    tokenize_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    rows_by_id,
    sample_rows,
)

SYMBOLS = ["<sep>", "<sep>>", "▁<mask>", "[ＡＡ]", "\t\t", "(x▁y)", "𝔘"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def unigram_model():
    """Build a small unigram model with NFKC normalization and no byte fallback."""
    model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    spec = model.normalizer_spec
    spec.add_dummy_prefix = spec.escape_whitespaces = spec.remove_extra_whitespaces = (
        True
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for i, piece in enumerate(
        ["▁", "a", "b", "é", "f", "i", "ab", "▁a", "▁ab", "fi", "bé", "ifa"]
    ):
        model.pieces.add(piece=piece, score=-1 - 2 ** (i - 11))
    return model


def build_tokenizer_pair(model):
    return compile_tokenizer(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@pytest.fixture(scope="module")
def unigram():
    return build_tokenizer_pair(unigram_model())


@pytest.fixture(scope="module", params=["unigram", "bpe"])
def with_symbols(request, library):
    model = (
        unigram_model()
        if request.param == "unigram"
        else ModelProto.FromString(library.serialized_model_proto())
    )
    for symbol in SYMBOLS:
        model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    return build_tokenizer_pair(model)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("ethina  .=-▁\n漢𝔘", max_size=80), min_size=1, max_size=5
    )
)
def test_shortest_path_encoding_matches_sentencepiece_bpe(tokenizer, library, texts):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert tokenizer.decode_batch(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text("abfi  \tﬁＡａe\u0301é▁z\x01"), min_size=1, max_size=5))
def test_unigram_model_with_normalizer_matches_sentencepiece(unigram, texts):
    compiled, reference = unigram
    assert compiled.encode_batch(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer, library, ids):
    assert tokenizer.decode_batch(pa.array([ids])).to_pylist() == [library.decode(ids)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*SYMBOLS, "<mask>", "(x y)", "<se", "p>", *"abfi Ａ"])
        ),
        min_size=1,
    )
)
def test_user_defined_piece_encoding_matches_sentencepiece(with_symbols, parts):
    (compiled, reference), texts = with_symbols, ["".join(text) for text in parts]
    assert compiled.encode_batch(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_long_sequences_without_safe_split_points_match_sentencepiece(
    tokenizer, library, unigram
):
    dna_sequence = "".join(random.Random(0).choices("acgt", k=100_000))
    texts = [
        dna_sequence,
        *(
            f"x{unit * count}y"
            for unit in ("a", " ", "ab", "=", "ifa")
            for count in (511, 513, 50_001)
        ),
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )
    model = unigram_model()
    model.pieces.add(piece="ba", score=-1.25)
    compiled, reference = build_tokenizer_pair(model)
    assert compiled.encode_batch(pa.array(["f" + "ab" * 600])).to_pylist() == [
        reference.encode("f" + "ab" * 600)
    ]


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk>",
        " " * 1000,
        random_text(1, 2000).replace(" ", ""),
        random_text(2, 100_000),
    ]
    encoded = make_documents(spark, texts, clashing=True).select(
        "doc_id", tokenizer.encode().alias("ids")
    )
    results = rows_by_id(encoded.withColumn("back", tokenizer.decode()))
    for doc_id, text in enumerate(texts):
        assert (results[doc_id]["ids"], results[doc_id]["back"]) == (
            library.encode(text or ""),
            text or "",
        )


def test_null_and_out_of_range_ids_decode_as_unknown(tokenizer):
    assert tokenizer.decode_batch(
        pa.array([None, [], [None], [-1, 32_000]])
    ).to_pylist() == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_query_matches_sentencepiece(spark, data_dir, library):
    results = rows_by_id(document_tokens(spark, data_dir))
    for doc in sample_rows(data_dir, "documents"):
        ids = library.encode(doc["text"])
        assert list(results.pop(doc["doc_id"]).values()) == [
            doc["doc_id"],
            ids,
            len(ids),
            True,
        ]
    assert not results


def test_preserves_row_count_and_handles_empty_input(spark, tokenizer):
    rows = tokenize_documents(
        make_documents(spark, ["a", "a", "a▁b"], [1, 1, None]), tokenizer
    ).collect()
    assert sorted(row.round_trip for row in rows) == [False, True, True]
    assert tokenize_documents(make_documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        compile_tokenizer(
            ModelProto(
                trainer_spec=TrainerSpec(model_type=TrainerSpec.WORD)
            ).SerializeToString()
        )
