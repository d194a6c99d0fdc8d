import pytest

from strata.schemas import CRM_DDL
from strata.sources.csv import MissingHeader, load_csv_typed, read_csv_strings
from strata.sources.jdbc import text_key_slices

ACCOUNTS_HEADER = "account,sector,year_established,revenue,employees,office_location,subsidiary_of\n"


def test_typed_load_keeps_quoted_empty_text(spark, tmp_path):
    # Made-up accounts lines: an unquoted empty field, a quoted empty field, doubled quotes.
    path = tmp_path / "accounts.csv"
    path.write_text(
        ACCOUNTS_HEADER
        + 'Acme,tech,1990,12.50,10,,\n'
        + '"",retail,,0.00,,"",Acme\n'
        + '"Say ""hi"" Ltd"," spaced ",2001,1.00,3,"Oslo, Norway",\n'
        + 'Acme,tech,1990,12.50,10,,\n'
    )
    rows = load_csv_typed(spark, str(path), CRM_DDL["accounts"]).collect()
    assert len(rows) == 4
    assert rows[0].office_location is None and rows[0].subsidiary_of is None
    assert rows[1].account == "" and rows[1].office_location == "" and rows[1].year_established is None
    assert rows[2].account == 'Say "hi" Ltd' and rows[2].sector == " spaced " and rows[2].office_location == "Oslo, Norway"
    assert str(rows[0].revenue) == "12.50"


@pytest.mark.parametrize("line", ["Acme,tech,1990\n", "Acme,tech,abc,1.00,1,x,y\n", "Acme,tech,1,1.00,1,x,y,z\n"])
def test_typed_load_fails_on_malformed_line(spark, tmp_path, line):
    path = tmp_path / "bad.csv"
    path.write_text(ACCOUNTS_HEADER + "Good,tech,1990,1.00,1,x,\n" + line)
    with pytest.raises(Exception):
        load_csv_typed(spark, str(path), CRM_DDL["accounts"]).collect()


def test_text_rows_need_the_header(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('a,b,c\nx,,"q""uote"\n"",y\n')
    rows = read_csv_strings(spark, str(good), ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("x", None, 'q"uote'), (None, "y", None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("x,,z\n")
    with pytest.raises(MissingHeader):
        read_csv_strings(spark, str(bad), ["a", "b", "c"])


def test_text_key_slices_cover_every_row_once():
    preds = text_key_slices("k", ["g", "p"])
    assert preds == ["k < 'g'", "k >= 'g' AND k < 'p'", "k >= 'p'", "k IS NULL"]
    assert text_key_slices("k", []) == ["k IS NOT NULL", "k IS NULL"]


def test_catalog_read_from_csv_numbers_lines_in_file_order(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from strata.plans import game_feed
    from strata.schemas import GAME_FIELDS

    catalog = spark.read.parquet(f"{sf001}/game_catalog.parquet")
    folder = str(tmp_path / "catalog")
    catalog.orderBy("line_no").select(*GAME_FIELDS).coalesce(1).write.csv(
        folder, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    back = game_feed.catalog_from_csv(spark, folder)
    expected = catalog.select("line_no", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in GAME_FIELDS])
    assert back.count() == catalog.count()
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    a = game_feed.catalog_messages(back).select("tick", "i", "key", "line_no", "value")
    b = game_feed.catalog_messages(catalog).select("tick", "i", "key", "line_no", "value")
    assert a.exceptAll(b).count() == 0


def test_kafka_topic_options():
    from strata.sources.messages import Topic

    t = Topic(kind="kafka", name="game-feed", bootstrap="broker:9092", max_per_trigger=1000)
    opts = t._kafka_options()
    assert opts["subscribe"] == "game-feed" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["maxOffsetsPerTrigger"] == "1000"


def test_quoted_line_breaks_stay_in_their_field(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text('a,b\n"one\ntwo",1\nthree,2\n')
    want = [("one\ntwo", "1"), ("three", "2")]
    assert [tuple(r) for r in read_csv_strings(spark, str(path), ["a", "b"]).collect()] == want
    assert [tuple(r) for r in load_csv_typed(spark, str(path), "a string, b string").collect()] == want
