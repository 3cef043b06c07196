"""Delivered CSV files whose headers differ."""

from datetime import date, datetime

from prepkit.sources.any_csv import column_names, read_any_csv


def rows(spark, *texts):
    files = [(i, None if t is None else bytearray(t, "utf-8")) for i, t in enumerate(texts)]
    return read_any_csv(spark.createDataFrame(files, "delivery_id long, content binary"))


def test_one_layout(spark):
    found = rows(spark, '\ufeffUser ID,amount,when,note\r\nu1,5,2026-06-01,"a, ""b""\nc"\r\n\r\nu2, -7 ,2026-06-02,\r\n')
    assert found.dtypes == [
        ("delivery_id", "bigint"), ("line_no", "int"), ("user_id", "string"), ("amount", "bigint"), ("when", "date"),
        ("note", "string"), ("unread", "map<string,string>"),
    ]
    assert sorted(map(tuple, found.collect())) == [
        (0, 2, "u1", 5, date(2026, 6, 1), 'a, "b"\nc', None), (0, 5, "u2", -7, date(2026, 6, 2), "", None),
    ]


def test_layouts_share_columns_and_keep_what_does_not_fit(spark):
    good = "".join(f"{i},{i}.5\n" for i in range(60))
    found = rows(
        spark, f"amount,weight\n{good}n/a,1,more\n", "seen,AMOUNT\n2026-06-01 10:00:00,7\nshort\n", "", None, "amount\n", "\n\n"
    )
    assert dict(found.dtypes) == {
        "delivery_id": "bigint", "line_no": "int", "amount": "bigint", "weight": "double", "seen": "string",
        "unread": "map<string,string>",
    }
    odd = {(r["delivery_id"], r["line_no"]): r.asDict() for r in found.where("delivery_id = 1 OR unread IS NOT NULL").collect()}
    assert odd == {
        (0, 62): dict(delivery_id=0, line_no=62, amount=None, weight=1.0, seen=None, unread={"amount": "n/a", "column_3": "more"}),
        (1, 2): dict(delivery_id=1, line_no=2, amount=7, weight=None, seen="2026-06-01 10:00:00", unread=None),
        (1, 3): dict(delivery_id=1, line_no=3, amount=None, weight=None, seen="short", unread=None),
    }
    assert found.count() == 63
    assert rows(spark, "at\n2026-06-01 10:00\n").first()["at"] == datetime(2026, 6, 1, 10)


def test_names_are_usable_and_differ():
    assert column_names(["", "A b", "a-b", "unread"]) == ["column_1", "a_b", "a_b_3", "unread_4"]
