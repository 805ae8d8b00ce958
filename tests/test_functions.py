"""Scalar column functions on small hand-made rows, odd values included."""


from cinespark.functions import columns as C


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_last_segment(spark):
    df = one_col(spark, ["a, b, c", "c", None, "a,b", ", x"])
    assert col_values(df, C.last_segment("v")) == ["c", "", None, "", "x"]


def test_strip_and_split(spark):
    df = one_col(spark, ["/Drama, War/", "", "Drama,War", "a, ", "/", None, "x, , y"])
    assert col_values(df, C.strip_and_split("v")) == [
        ["Drama", "War"],
        [""],
        ["Drama,War"],
        ["a", ""],
        [""],
        None,
        ["x", "", "y"],
    ]


def test_record_list_names(spark):
    df = one_col(
        spark,
        [
            "[{'id': 1, 'name': 'A'}]",
            "[]",
            "junk",
            None,
            "{'id': 1, 'name': 'A'}",
            "[{'id': 1}]",
            """[{'id': 2, 'name': "Bo's"}, {'id': 3, 'name': 'Sci Fi'}]""",
        ],
    )
    assert col_values(df, C.record_list_names("v")) == [
        ["A"],
        [],
        None,
        None,
        None,
        [None],
        ["Bo's", "Sci Fi"],
    ]


def test_squash_text_keeps_other_white_space(spark):
    df = one_col(spark, ["Ann Lee, Bo Wu", "Émile\tZola", "A B", None])
    assert col_values(df, C.squash_text("v")) == ["annlee,bowu", "émile\tzola", "a b", None]


def test_feature_soup_always_has_three_separators(spark):
    df = spark.createDataFrame([("Red Fox", None, "Ann Lee", "")], "a string, b string, c string, d string")
    assert col_values(df, C.feature_soup("a", "b", "c", "d")) == ["redfox  annlee "]


def test_blank_detection(spark):
    df = one_col(spark, ["", "\t", " ", " a ", "\n　 ", "x"])
    assert col_values(df, C.is_blank("v")) == [True, True, True, False, True, False]


def test_year_prefix_and_digits(spark):
    df = one_col(spark, ["1900-12-31", "1901-01-01", "January 5", None, "1901"])
    assert col_values(df, C.year_prefix("v")) == [1900, 1901, None, None, 1901]
    ids = one_col(spark, ["12", "12a", "1963-05-12", "99999999999999999999", "1\n", "007"])
    assert col_values(ids, C.digits_id("v")) == [12, None, None, None, None, 7]


def test_leading_int(spark):
    df = one_col(spark, ["99 min", "150", None, "min", " 9", "120min"])
    assert col_values(df, C.leading_int("v")) == [99, 150, None, None, None, 120]


def test_valid_rating(spark):
    df = one_col(spark, [0.5, 5.0, 3.25, 0.0, 5.5, None, float("nan"), -1.0, 10.0], "double")
    assert col_values(df, C.valid_rating("v")) == [True, True, False, False, False, False, False, False, False]


def test_seat_labels(spark):
    df = spark.createDataFrame([(1, 3), (20, 20), (6, 10)], "r int, n int")
    labels = col_values(df, C.seat_label("r", "n"))
    assert labels == ["A3", "T20", "F10"]
    lab = one_col(spark, labels + ["AA3", "A01", "U1", "A21", "A0"])
    assert col_values(lab, C.is_seat_label("v")) == [True] * 3 + [False] * 5
    assert col_values(one_col(spark, labels), C.seat_row("v")) == [1, 20, 6]


def test_seat_list_unpack_and_pack(spark):
    df = one_col(spark, ["A1  B2 ", "", " C3"])
    unpacked = col_values(df, C.seat_list("v"))
    assert unpacked == [["A1", "B2"], [], ["C3"]]
    packed = spark.createDataFrame([(u,) for u in unpacked], "a array<string>")
    assert col_values(packed, C.pack_seats("a")) == ["A1 B2", "", "C3"]


def test_record_list_names_in_other_forms(spark):
    df = one_col(
        spark,
        [
            "[{'id': 1, 'name': None}]",
            "[{'id': 2, 'name': 'A',},]",
            "[{'id': 3, 'name': 'x\\x41', 'on': True}]",
            "[{'id': 4, 'name': 'B'}]",
            "[{'id': 5, 'name': 'caf\\xe9'}]",
            "[{'id': 6, 'name': 'D'}] x [ ]",
            "[1, 2]",
            "not a list",
            None,
        ],
    )
    assert col_values(df, C.record_list_names("v")) == [
        [None],
        ["A"],
        ["xA"],
        ["B"],
        ["caf\u00e9"],
        None,
        None,
        None,
        None,
    ]
