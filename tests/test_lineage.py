"""Where rate lines go and what codes are called, against counts made by hand and by the
tables themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratefold.operators import landing, lineage, rates
from ratefold.schemas import GROUP_LINES_SCHEMA, RATE_LINES_SCHEMA
from tests.conftest import rows


def _lines(spark):
    def line(file, no, code, rate="10.5", refs='["7"]', type_="CPT", name="n", description="d"):
        values = dict(name=name, description=description, negotiated_rate=rate, billing_code=code, billing_code_type=type_,
                      service_code='["11"]', expiration_date="9999-12-31", provider_references=refs)
        return (file, no, None, *[values.get(f.name) for f in RATE_LINES_SCHEMA.fields[3:]])

    data = [line("a.csv", 1, "0470", name="x"), line("a.csv", 1, "0470", name="x"), line("a.csv", 2, "0470 ", name="y", refs="[7, 7.0, 9]"),
            line("a.csv", 3, "j1", type_=" cpt", refs="[]", name=" "), line("a.csv", 4, "J1", type_="", refs=None, name=None),
            line("a.csv", 5, "J1", rate="N/A"), line("b.csv", 1, None, refs="[null, 8]"), line("b.csv", 2, " ", rate="x")]
    groups = [("g.csv", 1, None, "7.00", "ein", "[1, 2, 3]", "t"), ("g.csv", 2, None, "7", "ein", "[1]", "t"),
              ("g.csv", 3, None, "8", "ein", None, "t"), ("g.csv", 4, None, None, "ein", "[5]", "t")]
    names = ["source_file", "line_no", "file_modified_at", "provider_group_id", "tin_type", "npi", "tin_value"]
    return (spark.createDataFrame(data, RATE_LINES_SCHEMA),
            spark.createDataFrame(groups, "source_file string, line_no long, file_modified_at timestamp, "
                                  "provider_group_id string, tin_type string, npi string, tin_value string")
            .select(*names).select(*[f.name for f in GROUP_LINES_SCHEMA.fields]))


def test_rate_files_are_traced_through_the_load(spark):
    lines, groups = _lines(spark)
    got = rows(lineage.trace_rate_files(landing.landing_rates(lines), groups))
    # file, lines, repeated, rejected, without group, rates rows, unresolved, rows with an NPI
    assert got == [("a.csv", 6, 1, 1, 2, 5, 1, 16), ("b.csv", 2, 0, 1, 0, 2, 1, 0)]


def test_traced_counts_equal_the_tables_they_describe(spark, data_dir):
    from ratefold.sources import tables
    folder = f"{data_dir}/sf0.001"
    labelled, groups = landing.landing_rates(tables.rate_lines(spark, folder)), tables.group_lines(spark, folder)
    total = lineage.trace_rate_files(labelled, groups).agg(
        F.sum("lines"), F.sum("rejected_lines"), F.sum("rates_rows"), F.sum("npi_rows")).first()
    built = rates.build_rates(labelled)
    met = built.join(rates.build_providers(groups), "provider_group_id").count()
    assert tuple(total) == (labelled.count(), landing.reject_unparseable_rates(labelled).count(), built.count(), met)


def test_codes_are_listed_once_with_all_spellings(spark):
    lines, _ = _lines(spark)
    assert rows(lineage.billing_code_catalog(lines)) == [
        ("0470", ["CPT"], "x", "d", ["0470", "0470 "], 2), ("J1", ["CPT"], "n", "d", ["J1", "j1"], 3)]
    assert lineage.billing_code_catalog(lines.limit(0)).count() == 0
