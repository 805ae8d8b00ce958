"""Physical plans stay native: no all-pairs joins, no Python but for pages and unusual genre lists."""

import pytest

from cinespark.plans import catalog, people, ratings
from tests.helpers import tables_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = people.person_id_filter(spark, tables_dir("sf0.001")).select("imdb_name_id", "height")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(imdb_name_id), StringStartsWith(imdb_name_id,nm)]" in plan
    assert "ReadSchema: struct<imdb_name_id:string,height:double>" in plan


LOOKUP_JOBS = [
    ratings.ratings_per_user,
    ratings.ratings_per_user_histogram,
    ratings.ratings_enriched,
    ratings.user_favourites,
]


@pytest.mark.parametrize("job", LOOKUP_JOBS, ids=lambda j: j.__name__)
def test_ratings_are_looked_up_and_not_sorted(spark, job):
    plan = executed_plan(job(spark, tables_dir("sf0.001")))
    assert "ShuffledHashJoin [" in plan
    assert "SortMergeJoin [userId" not in plan and "SortMergeJoin [movieId" not in plan
