"""Physical plans: pushdown, pruning, hash aggregation and group limits."""

import os

import pytest

from tagjoy.plans import hourly, sliding


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_replay_plan(spark, folder):
    df = hourly.hourly_smile_replay(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_of(df)
    assert "StringContains(text,:))" in plan
    assert "user" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "SortAggregate" not in plan
    assert "Python" not in plan


def test_sliding_ranking_plan(spark, folder):
    df = sliding.sliding_emoji_ranking(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_of(df)
    assert "EqualTo(lang,en)" in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_english_rows_of_the_language_ranking_are_the_sliding_ranking(spark, folder):
    by_lang = sliding.sliding_emoji_by_lang(spark, folder).where("lang = 'en'").drop("lang")
    ranking = sliding.sliding_emoji_ranking(spark, folder)
    assert by_lang.count() == ranking.count() > 0
    assert by_lang.exceptAll(ranking).count() == 0
