from pyspark.sql import functions as F

from ridewise.functions import (
    flag_is_set,
    flag_to_int,
    parse_booking_date,
    parse_booking_time,
    parse_number,
    standardize_category,
    standardize_id,
    strip_text,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_splits_on_any_non_letter(spark):
    got = one_col(spark, ["sector 29a", "e-bike", "eBike", "o'neil's", "UPI", "  cash\t", "nan", " nan ", "", None],
                  standardize_category)
    assert got == ["Sector 29A", "E-Bike", "Ebike", "O'Neil'S", "Upi", "Cash", None, None, "", None]


def test_title_case_matches_python_on_feed_like_text(spark):
    values = ["prime suv", "XL VAN", "café row", "çinar square", "großmarkt gate", "north-east 5th", "a  b"]
    assert one_col(spark, values, standardize_category) == [v.title() for v in values]


def test_strip_removes_unicode_whitespace(spark):
    values = ["\t x \n", "\xa0y　", " z ", " in ner "]
    assert one_col(spark, values, strip_text) == [v.strip() for v in values]


def test_ids_lose_quotes_and_outer_space(spark):
    values = ['"BK01"', '  "BK01" ', "BK01", '""', 'a "b" c', None]
    assert one_col(spark, values, standardize_id) == ["BK01", "BK01", "BK01", "", "a b c", None]


def test_numbers_parse_leniently(spark):
    values = ["1", " 2.5 ", "-3", "1e3", ".5", "5.", "abc", "1,250", "inf", "NaN", "1e400", "", None]
    assert one_col(spark, values, parse_number) == [
        1.0, 2.5, -3.0, 1000.0, 0.5, 5.0, None, None, None, None, None, None, None,
    ]


def test_flags_set_only_at_exactly_one(spark):
    values = ["1", "1.0", "0", "2", "1.9", "x", "-1", None]
    assert one_col(spark, values, flag_is_set) == [True, True, False, False, False, False, False, False]
    assert one_col(spark, values, flag_to_int) == [1, 1, 0, 2, 1, 0, -1, 0]


def test_dates_and_times(spark):
    import datetime as dt

    dates = ["2024-1-5", "2024-02-30", "2024-13-01", "2024/03/04", "2024-06-11 08:15:00", " 2024-03-04 ", None]
    assert one_col(spark, dates, parse_booking_date) == [
        dt.date(2024, 1, 5), None, None, None, None, dt.date(2024, 3, 4), None,
    ]
    times = ["9:5:3", "10:00", "24:00:00", "23:59:59", "12:60:00", None]
    assert one_col(spark, times, parse_booking_time) == ["09:05:03", None, None, "23:59:59", None, None]


def test_unusual_dates_times_and_numbers(spark):
    import datetime as dt

    dates = ["0000-01-01", "0001-1-1", "2023-2-29", "2024-2-29", "9999-12-31", "2024-00-10", "2024-1-05T", "+2024-1-5"]
    assert one_col(spark, dates, parse_booking_date) == [
        None, dt.date(1, 1, 1), None, dt.date(2024, 2, 29), dt.date(9999, 12, 31), None, None, None]
    times = ["19:5:30", "0:00:0", " 7:08:9\t", "007:08:09", "1:2:3:4", "20:60:1", "-1:00:00"]
    assert one_col(spark, times, parse_booking_time) == ["19:05:30", "00:00:00", "07:08:09", None, None, None, None]
    assert one_col(spark, ["-1e400", "1.7976931348623157e308", "-0", "1d", "0x1"], parse_number) == [
        None, 1.7976931348623157e308, 0.0, None, None]


def test_plain_values_and_the_same_values_in_white_space_clean_alike(spark):
    values = ["2024-02-29", "2023-02-29", "0001-01-01", "23:59:59", "24:00:00", "12.50", "007", "1.", "BK01", "nan", "Sector 4C", "a  b", "-"]
    for clean in (strip_text, standardize_id, standardize_category, parse_number, flag_to_int, parse_booking_date, parse_booking_time):
        plain = one_col(spark, values, clean)
        for before, after in (("", "\n"), ("\xa0", ""), ("\t", "\u3000"), ("", "\x1f")):
            assert one_col(spark, [before + v + after for v in values], clean) == plain, clean.__name__
