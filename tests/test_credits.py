"""Decoding of cast and crew lists."""

import ast
import tempfile

import pytest

from cinespark.plans.credits import film_people, unreadable_credits, write_film_people
from cinespark.sources.tables import CREDITS, load
from tests.helpers import tables_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_people_equal_plain_decoding(spark, sf):
    credits = {row.id: row for row in load(spark, tables_dir(sf), "credits").collect()}
    expected = []
    for film, row in credits.items():
        for kind, role in (("cast", "character"), ("crew", "job")):
            for position, person in enumerate(ast.literal_eval(row[kind] or "[]")):
                fields = [person.get(name) for name in ("id", "name", "gender", role, "department", "profile_path")]
                expected.append((film, kind, position, *fields))
    found = [tuple(row) for row in film_people(spark, tables_dir(sf)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert unreadable_credits(spark, tables_dir(sf)).count() == 0


def test_odd_lists(spark):
    """Lists made up for the test, some of them broken on purpose."""
    cast = r"""[{'id': 7, 'name': "Ann O'Hara", 'gender': None, 'character': 'A \'b\' é\n', 'order': 0}, {'id': 'x', 'gender': 2}]"""
    rows = [
        (1, cast, "[{'id': 9, 'name': 'Bo', 'job': 'Director', 'department': 'Directing'"),
        (1, cast, "[{'id': 9, 'name': 'Bo', 'job': 'Director', 'department': 'Directing'"),
        (2, "[{[]: 1}]", "[{'id': 9, 'job': 'Editor', 'department': 'Editing', 'profile_path': '/p.jpg'}]"),
        (3, None, "[]"),
        (4, "", "{'id': 1}"),
    ]
    tables = write_film_people(spark.createDataFrame(rows, CREDITS), tempfile.mkdtemp(prefix="cinespark-credits-") + "/out")
    people = {(kind, *row) for kind in ("cast", "crew") for row in tables[kind].collect()}
    assert people == {
        ("cast", 1, 0, 7, "Ann O'Hara", None, "A 'b' é\n", None, None),
        ("cast", 1, 1, None, None, 2, None, None, None),
        ("crew", 2, 0, 9, None, None, "Editor", "Editing", "/p.jpg"),
    }
    held = {(row.id, row.kind, row.text) for row in tables["quarantine"].collect()}
    assert held == {(1, "crew", rows[0][2]), (2, "cast", "[{[]: 1}]"), (4, "cast", ""), (4, "crew", "{'id': 1}")}
