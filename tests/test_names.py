"""Name variants against a comparison of all pairs, on small made-up names."""

import itertools
import random
import unicodedata

from salesmart.plans.names import catalogue_name_variants


def _form(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c))
    return " ".join(plain.lower().split())


def _edits(a, b):
    """0 or 1 if one edit makes the texts equal, else None."""
    if a == b:
        return 0
    shorter, longer = sorted((a, b), key=len)
    cut = [longer[:i] + longer[i + 1 :] for i in range(len(longer))]
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b, strict=True)) == 1 else None
    return 1 if shorter in cut else None


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    names = ["", "a", "B", " b ", "é", "Été", "ETE", "Live, Vol. 1", "Live, Vol. 2", "Live Vol. 1", "Live,  Vol. 1", "ab", "ba", "x" * 500, "x" * 499 + "y"]
    names += ["".join(draw.choices("aábB 1", k=draw.randrange(1, 6))) for _ in range(150)]
    rows = spark.createDataFrame([(n,) for n in [*names, *names[:20], None]], "Name string")
    none = rows.where("false")
    tables = {"artist": rows, "album": none.withColumnRenamed("Name", "Title"), "track": rows.limit(5)}
    found = [tuple(r) for r in catalogue_name_variants(tables).where("Kind = 'artist'").collect()]
    expected = set()
    for a, b in itertools.combinations(sorted(set(names)), 2):
        edits = _edits(_form(a), _form(b))
        if edits is not None and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]:
            expected.add(("artist", a, b, edits))
    assert len(found) == len(set(found)) and set(found) == expected


def test_what_is_left_of_names_is_not_broadcast(spark):
    rows = spark.createDataFrame([("Golden Hour",), ("Golden Hours",)], "Name string")
    tables = {"artist": rows, "album": rows.withColumnRenamed("Name", "Title"), "track": rows}
    found = catalogue_name_variants(tables)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.Kind for r in found.collect()) == ["album", "artist", "track"]
