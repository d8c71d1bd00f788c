import pytest

from helpers import assert_same
from tessera.streaming import scores as S


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_streamed_scores_match_sql(spark, request, which):
    data = request.getfixturevalue(which)
    assert_same(S.quality_score_stream(spark, data), data, S.QUALITY_SCORE_STREAM_SQL)
