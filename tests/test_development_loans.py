import pytest

from helpers import assert_same
from tessera.plans import development_loans as P


@pytest.mark.parametrize("name", ["PROJECT_THEMES", "PROJECT_THEME_TOP10", "PROJECT_COUNTRY_TOP10"])
def test_project_jobs(spark, sf01, odd_dir, name):
    for d in (sf01, odd_dir):
        assert_same(getattr(P, name.lower())(spark, d), d, getattr(P, name + "_SQL"))


def test_blank_names_filled(spark, sf01):
    themes = P.project_themes(spark, sf01)
    assert themes.where("name IS NULL OR name = ''").count() == 0
