"""The named views hold what their operators give."""

import pytest

from stancewatch import jobs
from stancewatch.operators import approval
from stancewatch.sources import views


@pytest.mark.parametrize("name", views.VIEW_NAMES)
def test_views_equal_their_operators(spark, sf001, name):
    posts = jobs._posts(spark, sf001)
    assert name in views.register_views(posts)
    expected = getattr(approval, name)(posts)
    found = views.scan_view(spark, name)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE candidate IS NOT NULL").first()[0] > 0
    # Registering again replaces the views.
    views.register_views(posts.limit(0))
    assert views.scan_view(spark, name).count() == 0
