import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from motionfeed.llm.anchors import winnow
from motionfeed.llm.arrays import mix64, counts_to_offsets, window_hashes
from motionfeed.llm.words import split_terms, split_words
from tests.llm.corpora import words_of


@given(st.lists(st.none() | st.text("ab\0é \n\xa0", max_size=40), max_size=6))
def test_hashes_and_codes_map_one_to_one_to_words(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    for word_ids in (words.hashes().tolist(), words.codes().tolist()):
        assert (
            len(set(zip(expected, word_ids, strict=True)))
            == len(set(expected))
            == len(set(word_ids))
        )


def test_split_terms_ignores_case_and_punctuation():
    hashes = (
        split_terms(pa.array(["Über “alles”, 42!", "über alles 42"])).hashes().tolist()
    )
    assert hashes[:3] == hashes[3:]


@given(st.lists(st.lists(st.integers(0, 1), max_size=30), min_size=1, max_size=4))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(rows):
    values = mix64(np.array([value for row in rows for value in row], np.int64))
    segments = winnow(
        window_hashes(values, 3),
        counts_to_offsets(np.array(list(map(len, rows)))),
        window=7,
        gram=3,
    )
    anchors, covered = {}, []
    for row, first, count, anchor in zip(
        segments.row, segments.start, segments.windows, segments.anchor
    ):
        for start in range(first, first + count):
            covered.append((row, start))
            assert (
                anchors.setdefault(tuple(rows[row][start : start + 7]), anchor)
                == anchor
            )
    assert covered == [
        (row_index, start)
        for row_index, row in enumerate(rows)
        for start in range(len(row) - 6)
    ]
