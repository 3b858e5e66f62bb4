"""Check that the bitmap pre-filter loses no rows, even when saturated."""

from dataclasses import replace

import pytest

from orderloom.operators.sieve import BITMAP_WORDS, Sieve
from tests.support import frame, sorted_rows


@pytest.mark.parametrize("words", [1, BITMAP_WORDS])
def test_split_has_no_false_negatives_and_preserves_all_rows(spark, words):
    ids = [None, *map(str, range(500))]
    df = frame(spark, "id string, _word int", [(key, 0) for key in ids])
    keys_df = frame(spark, "id string", [(key,) for key in ids[::20]])
    bitmap_filter = replace(Sieve.of(keys_df, ["id"]), words=words)
    candidates = bitmap_filter.candidates(df).collect()
    non_candidates = bitmap_filter.others(df).collect()
    assert non_candidates and set(ids[::20]) <= {row.id for row in candidates}
    assert sorted_rows(candidates + non_candidates) == sorted_rows(df)
