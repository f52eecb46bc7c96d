from pyspark.sql import functions as F

from kestrel.plans.profiles import export_nested, scan_flat, scan_nested


def _lines(spark, lines):
    return spark.createDataFrame([("f.txt", i, s) for i, s in enumerate(lines)],
                                 "source_file string, line_no int, line string")


def test_nested_scan(spark):
    lines = ["Ines Roth,Per_Liv_Olu,Bo:4,Dock 9_Riga",
             "a,,k:1_k:2_j:x_m,street",
             "just a name",
             "b,f1,,s_c_d,extra"]
    got = scan_nested(_lines(spark, lines)).orderBy("line_no").collect()
    assert got[0]["name"] == "Ines Roth" and got[0]["friends"] == ["Per", "Liv", "Olu"]
    assert got[0]["children"] == {"Bo": 4}
    assert (got[0]["address"]["street"], got[0]["address"]["city"]) == ("Dock 9", "Riga")
    assert got[1]["friends"] == [] and got[1]["children"] == {"k": 1, "j": None, "m": None}
    assert got[1]["address"]["street"] == "street" and got[1]["address"]["city"] is None
    assert got[2]["name"] == "just a name" and got[2]["friends"] is None and got[2]["address"] is None
    assert got[3]["children"] == {} and got[3]["address"]["city"] == "c_d"


def test_nested_round_trip(spark):
    lines = ["n1,a_b,x:1_y:2,st_ct", "n2,,,st"]
    scanned = scan_nested(_lines(spark, lines))
    again = scan_nested(export_nested(scanned))
    a = sorted(tuple(r) for r in scanned.select("name", "friends", F.to_json("children"), "address").collect())
    b = sorted(tuple(r) for r in again.select("name", "friends", F.to_json("children"), "address").collect())
    assert a == b


def test_flat_scan(spark):
    got = scan_flat(_lines(spark, ["a,b,c,d,e", " x y z", "", "p,,q"])).orderBy("line_no").collect()
    assert [tuple(r)[2:] for r in got] == [("a", "b", "c", "d"), (" x y z", None, None, None),
                                         ("", None, None, None), ("p", "", "q", None)]


def test_load_into_table_replaces_content(spark):
    from kestrel.plans.profiles import load_into_table

    first = load_into_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), "t_replace")
    assert first.count() == 2
    second = load_into_table(spark.createDataFrame([(3, "c")], "id int, name string"), "t_replace")
    assert [tuple(r) for r in second.collect()] == [(3, "c")]


def test_export_round_trip_on_the_profile_table(spark, sf):
    from kestrel.plans.profiles import nested_delimited_scan
    from kestrel.sources.tables import read_table

    lines = read_table(spark, sf, "profile_lines")
    # Lines with exactly four fields, no repeated child names and integer ages only.
    fields = F.split("line", ",", -1)
    kids = F.transform(F.split(F.get(fields, 2), "_", -1), lambda i: F.split(i, ":", 2))
    clean = lines.where(
        (F.size(fields) == 4)
        & (F.get(fields, 2) != "")
        & F.forall(kids, lambda k: (F.size(k) == 2) & F.get(k, 1).rlike(r"^-?[0-9]{1,9}$"))
        & (F.size(F.array_distinct(F.transform(kids, lambda k: F.get(k, 0)))) == F.size(kids)))
    scanned = scan_nested(clean)
    again = scan_nested(export_nested(scanned))
    cols = ["source_file", "line_no", "name", "friends", F.to_json(F.map_entries(F.map_from_entries(
        F.array_sort(F.map_entries("children"))))).alias("c"), "address"]
    assert scanned.count() > 0
    assert sorted(map(tuple, scanned.select(*cols).collect())) == sorted(map(tuple, again.select(*cols).collect()))
    assert nested_delimited_scan(spark, sf).count() == lines.count()
