"""Loading into constrained tables equals a plain loop over a few rows (made up for the test)."""

import json
from collections import Counter
from shadowsync.operators import loading as L
from shadowsync.sources.tables import SCHEMAS

# People have a boss among themselves; tasks belong to people.  The second database spells a table
# differently, lacks the source column "note" and declares no boss.
PEOPLE = [("one", 1, "a@x", None, "n"), ("one", 2, "b@x", 1, "n"), ("one", 3, "bad", 2, "n"), ("one", 4, "d@x", 3, None), ("one", 5, "e@x", 4, "n"),
          ("one", 6, "same@x", None, "n"), ("one", 7, "same@x", None, "n"), ("one", 8, "h@x", 99, "n"),
          ("two", 1, "a@x", 5, "n"), ("two", 2, "bad", None, "n"), ("two", 3, "same@x", 2, "n"), ("elsewhere", 1, "bad", 1, "n")]
TASKS = ([("one", 100 + i, 1, 3) for i in range(40)] + [("one", 1, 1, 1), ("one", 2, 1, None), ("one", 3, 1, 5), ("one", 4, 1, 8), ("one", 5, 1, 77)]
         + [("two", 1, 1, 2), ("two", 2, 1, 3)])


def catalog(spark):
    rows = []
    for db, people in (("one", "people"), ("two", "People")):
        for side, name in (("source", "people"), ("target", people)):
            columns = [("id", "int8", True, 1, None), ("email", "text", True, None, None), ("boss", "int8", False, None, None)]
            columns += [("note", "text", False, None, None)] if (side, db) != ("source", "two") else []
            columns += [("size", "int8", True, None, "length(email)"), ("extra", "int4", False, None, None)] if side == "target" else []
            rows += [(side, db, "public", name, i, c, t, "base", nn, None, pk, gen) for i, (c, t, nn, pk, gen) in enumerate(columns, 1)]
        for side in ("source", "target"):
            rows += [(side, db, "public", "tasks", i, c, "int8", "base", pk is not None, None, pk, None)
                     for i, (c, pk) in enumerate((("id", 2), ("part", 1), ("owner", None)), 1)]
    return spark.createDataFrame(rows, SCHEMAS["catalog_columns"])


def constraints(spark):
    rows = []
    for db, people in (("one", "people"), ("two", "People")):
        rows += [("target", db, "public", people, "email_check", "check", ["email"], None, None, None, "position('@' IN email) > 1"),
                 ("target", db, "public", people, "email_key", "unique", ["email"], None, None, None, None),
                 ("target", db, "public", "tasks", "owner_fk", "foreign_key", ["owner"], people, ["id"], "set_null", None)]
    rows.append(("target", "one", "public", "people", "boss_fk", "foreign_key", ["boss"], "people", ["id"], "no_action", None))
    return spark.createDataFrame(rows, SCHEMAS["catalog_constraints"])


def expected():
    people = {(db, i): (email, boss) for db, i, email, boss, _ in PEOPLE if db != "elsewhere"}
    emails = Counter((db, email) for (db, _), (email, _) in people.items())
    links = [(("people", db, i), "boss_fk", ("people", db, boss)) for (db, i), (_, boss) in people.items() if db == "one" and boss is not None]
    links += [(("tasks", db, i), "owner_fk", ("people", db, owner)) for db, i, _, owner in TASKS if owner is not None]
    level = {}
    for (db, i), (email, _) in people.items():
        names = {"email_check"} if "@" not in email else set()
        names |= {"email_key"} if emails[db, email] > 1 else set()
        if names:
            level["people", db, i] = (0, names)
    for child, name, parent in links:
        if parent[1:] not in people:
            level.setdefault(child, (0, set()))[1].add(name)
    depth = 0
    while any(at == depth for at, _ in level.values()):
        last = {row for row, (at, _) in level.items() if at == depth}
        found = {}
        for child, name, parent in links:
            if parent in last and child not in level:
                found.setdefault(child, (depth + 1, set()))[1].add(name)
        level |= found
        depth += 1
    return {row: (at, sorted(names)) for row, (at, names) in level.items()}


def tables(spark):
    people = spark.createDataFrame(PEOPLE, "db_name string, id long, email string, boss long, note string")
    tasks = spark.createDataFrame(TASKS, "db_name string, id long, part long, owner long")
    return L.as_target_tables({"people": people, "tasks": tasks}, catalog(spark))


def test_nothing_to_load(spark):
    given = {name: t.filter("false") for name, t in tables(spark).items()}
    loaded, aside = L.split_rows(given, L.rows_to_set_aside(given, catalog(spark), constraints(spark)))
    assert aside.isEmpty() and all(t.isEmpty() for t in loaded.values())
