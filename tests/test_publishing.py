"""Tests for batch job I/O: CSV sources, reports, quarantine tables and partitioned tables."""

from __future__ import annotations

import csv
import json
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.samples import LAYOUTS, NOON, make_csv_line_rows, nyc, reading, sf
from tests.support import (
    assert_same_rows,
    read_csv_records,
    collect_sorted_rows,
    run_sql,
)
from turnout.catalog import all_jobs
from turnout.cli import main
from turnout.plans.borough import sql as borough_sql
from turnout.plans.borough.cleaning import (
    borough_cleaning_funnel,
    borough_incidents_clean,
)
from turnout.plans.borough.reports import (
    borough_year_traffic_report,
    run_borough_analysis,
)
from turnout.plans.loads.conformed import incidents_conformed, replace_partitions
from turnout.plans.loads.csv_ingest import incident_csv_ingest
from turnout.plans.loads.revisions import incident_upsert_latest
from turnout.plans.maps import sql as map_sql
from turnout.plans.maps.density import incident_map_tiles
from turnout.plans.maps.markers import zip_map_geojson
from turnout.plans.settings import Settings
from turnout.plans.zips import sql as zip_sql
from turnout.plans.zips.reports import (
    nyc_zip_located,
    run_nyc_zip_report,
    run_sf_zip_report,
    sf_zip_located,
)
from turnout.sources.csv_files import (
    MULTI_LINE,
    OPTION_PREFIX,
    MultilineRecordError,
    read_csv,
    write_csv,
)
from turnout.sources.layouts import MissingColumnsError
from turnout.sources.tables import create_literal_df, read_table
from turnout.workspace import materialize


def write_source_csv(folder: Path, table: str, rows: list[dict]) -> str:
    """Write a source CSV with only the columns of `rows`, in reverse order, and return its path."""
    headers = {field.name: field.header for field in LAYOUTS[table].fields}
    columns = list(reversed(rows[0]))
    path = folder / f"{table}.csv"
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(headers[name] for name in columns)
        writer.writerows([row[name] for name in columns] for row in rows)
    return str(path)


@pytest.fixture(scope="module")
def awkward_csv(spark, awkward_dir, tmp_path_factory) -> dict[str, str]:
    csv_dir = str(tmp_path_factory.mktemp("csv"))
    return {
        name: write_csv(
            layout.with_headers(read_table(spark, awkward_dir, layout)), csv_dir, name
        )
        for name, layout in LAYOUTS.items()
    }


def test_borough_analysis_from_csv(spark, awkward_dir, awkward_csv, tmp_path):
    sources = [
        awkward_csv[name]
        for name in ("nyc_incidents", "nyc_firehouses", "traffic_counts")
    ]
    combined_df = run_borough_analysis(spark, *sources, str(tmp_path), MULTI_LINE)
    assert_same_rows(
        combined_df, run_sql(borough_sql.BOROUGH_ANALYSIS_RUN, awkward_dir)
    )


def test_nyc_zip_report_from_csv_is_sorted_and_printed(
    spark, awkward_dir, awkward_csv, capsys
):
    sources = awkward_csv["nyc_incidents"], awkward_csv["nyc_firehouses"]
    report_df = run_nyc_zip_report(spark, *sources, MULTI_LINE)
    assert_same_rows(report_df, run_sql(zip_sql.NYC_ZIP_REPORT, awkward_dir))
    assert [(row.zipcode,) for row in report_df.collect()] == collect_sorted_rows(
        report_df, "zipcode"
    )
    assert "01234" in capsys.readouterr().out


def test_sf_zip_report_accepts_stations_as_csv_or_pairs(
    spark, awkward_dir, awkward_csv
):
    station_pairs = [(1, 94002), (2, "94004"), (3, 94000), (4, "94002")]
    for stations in (awkward_csv["sf_stations"], station_pairs):
        report_df = run_sf_zip_report(
            spark, awkward_csv["sf_incidents"], stations, MULTI_LINE
        )
        assert_same_rows(report_df, run_sql(zip_sql.SF_ZIP_REPORT, awkward_dir))


def test_sf_zip_report_defaults_to_builtin_stations(spark, tmp_path):
    report_df = run_sf_zip_report(
        spark, write_source_csv(tmp_path, "sf_incidents", [sf()])
    )
    counts = dict(collect_sorted_rows(report_df, "zipcode", "station_count"))
    assert (len(counts), sum(counts.values()), counts["94124"]) == (25, 45, 4)


def test_borough_command_overwrites_reports(spark, tmp_path):
    output_dir = tmp_path / "out"
    firehouses = write_source_csv(
        tmp_path, "nyc_firehouses", [{"borough": "Bronx"}] * 2
    )
    traffic = write_source_csv(
        tmp_path, "traffic_counts", [reading(), reading(volume=-1)]
    )
    runs = (
        [nyc(alarm=NOON.replace(year=2014), borough_label="1 - Manhattan")],
        [
            nyc(borough_label="5 - Queens"),
            nyc(alarm=NOON.replace(year=2013)),
            nyc(arrival_text="n/a"),
        ],
    )
    for rows in runs:
        incidents = write_source_csv(tmp_path, "nyc_incidents", rows)
        assert main(["boroughs", incidents, firehouses, traffic, str(output_dir)]) == 0

    boroughs = [
        list(record.values())
        for record in read_csv_records(output_dir / "borough_response")
    ]
    assert boroughs == [["Bronx", "300.0", "", "2"], ["Queens", "300.0", "", ""]]
    years = [
        list(record.values())
        for record in read_csv_records(output_dir / "yearly_severity")
    ]
    assert years == [[year, "", "", "300.0", "", "", ""] for year in ("2013", "2020")]
    totals = read_csv_records(output_dir / "yearly_traffic")
    assert totals == [{"borough": "Bronx", "year": "2020", "traffic_volume": "49"}]
    assert borough_incidents_clean(spark, str(tmp_path)).count() == 2


def test_missing_column_fails_job_before_writing(spark, tmp_path, capsys):
    incidents = write_source_csv(tmp_path, "nyc_incidents", [nyc()])
    firehouses = write_source_csv(tmp_path, "nyc_firehouses", [{"borough": "Bronx"}])
    traffic = write_source_csv(
        tmp_path, "traffic_counts", [{"borough": "Bronx", "year": 2020}]
    )
    assert (
        main(["boroughs", incidents, firehouses, traffic, str(tmp_path / "out")]) == 1
    )
    assert "lacks the column(s) Vol" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
    with pytest.raises(MissingColumnsError, match="Postcode"):
        run_nyc_zip_report(spark, incidents, firehouses)
    with pytest.raises(MissingColumnsError, match="Alarm DtTm"):
        run_sf_zip_report(spark, incidents, [])


def test_upsert_requires_loaded_at_column(spark, tmp_path):
    row_without_loaded_at = {
        name: value for name, value in nyc().items() if name != "loaded_at"
    }
    write_source_csv(tmp_path, "nyc_incidents", [row_without_loaded_at])
    with pytest.raises(MissingColumnsError, match="LOADED_AT"):
        incident_upsert_latest(spark, str(tmp_path))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [None, "", " 007 ", 'a,"b"', "back\\slash\\", "two\nlines", "#hash", "ünï"]
    source_df = create_literal_df(spark, enumerate(texts), "number int, text string")
    path = write_csv(source_df, str(tmp_path), "texts")
    column_types = {"text": "string", "number": "int"}
    typed_df = read_csv(spark, path, column_types, options=MULTI_LINE)
    assert collect_sorted_rows(typed_df, "number", "text") == collect_sorted_rows(
        source_df
    )
    assert (
        read_csv(spark, path, infer=True, options=MULTI_LINE).dtypes == source_df.dtypes
    )


@pytest.mark.parametrize(
    "name",
    [
        "borough_incidents_clean",
        "borough_response_report",
        "yearly_severity_report",
        "yearly_traffic_report",
        "borough_sensitivity_run",
    ],
)
def test_csv_matches_parquet_or_raises_multiline_error(
    spark, tables, tmp_path, configure, name
):
    def write_parquet_and_csv(free_text: str) -> str:
        incidents = [
            nyc(),
            nyc(310, incident_type=""),
            nyc(320, incident_type=free_text),
        ]
        traffic = [
            reading(borough=""),
            reading(borough=None),
            reading(borough=free_text),
        ]
        parquet_dir = tables(nyc_incidents=incidents, traffic_counts=traffic)
        for table in ("nyc_incidents", "nyc_firehouses", "traffic_counts"):
            df = LAYOUTS[table].with_headers(
                read_table(spark, parquet_dir, LAYOUTS[table])
            )
            write_csv(df, str(tmp_path), f"{table}.csv")
        return parquet_dir

    job = all_jobs()[name]
    query = getattr(borough_sql, name.upper())
    expected = run_sql(query, write_parquet_and_csv('one, "quoted" line'))
    assert_same_rows(job(spark, str(tmp_path)), expected)
    expected = run_sql(query, write_parquet_and_csv("two\nlines"))
    with pytest.raises(MultilineRecordError, match="multiLine=true"):
        job(spark, str(tmp_path))
    configure(f"{OPTION_PREFIX}multiLine", "true")
    assert_same_rows(job(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("line", "torn"),
    [
        ('1;5" nail', False),
        ('"a;""b""";""', False),
        ('1;a,"b', False),
        ('1;"a"" b', True),
        ('"a;b";"', True),
        ('1;"' + 'long ""text"" ' * 20_000, True),
    ],
    ids=range(6),
)
def test_only_unclosed_quoted_field_raises_multiline_error(spark, tmp_path, line, torn):
    (tmp_path / "a.csv").write_text(f"x;y\n{line}\n")
    with pytest.raises(MultilineRecordError) if torn else nullcontext():
        read_csv(spark, str(tmp_path), options={"sep": ";"})


def test_csv_without_multiline_records_is_splittable(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    df = read_csv(
        spark,
        write_source_csv(
            tmp_path, "nyc_incidents", [nyc(incident_type='a, "b"')] * 500
        ),
    )
    assert df.rdd.getNumPartitions() > 10 and df.count() == 500


def test_single_partition_write_is_read_as_multiple_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    source_df = spark.range(250_000, numPartitions=1).withColumn(
        "text", lit('two\n"lines"')
    )
    path = write_csv(source_df, str(tmp_path), "texts")
    typed_df = read_csv(spark, path, dict(source_df.dtypes), options=MULTI_LINE)
    partition_counts_df = typed_df.groupBy(spark_partition_id()).count()
    assert collect_sorted_rows(partition_counts_df, "count") == [
        (50_000,),
        (100_000,),
        (100_000,),
    ]
    assert_same_rows(typed_df, source_df.toArrow())
    assert [int(record["id"]) for record in read_csv_records(Path(path))] == list(
        range(250_000)
    )


@pytest.mark.parametrize(("setting", "parts"), [(-1, 2), (40_000, 3), (200_000, 1)])
def test_write_csv_respects_max_records_per_file(
    spark, tmp_path, configure, setting, parts
):
    configure("spark.sql.files.maxRecordsPerFile", setting)
    path = write_csv(spark.range(120_000, numPartitions=1), str(tmp_path), "numbers")
    assert len(list(Path(path).glob("*.csv"))) == parts


def test_commands_fail_on_multiline_records_unless_enabled(spark, tmp_path, capsys):
    incidents = write_source_csv(
        tmp_path, "nyc_incidents", [nyc(incident_type="two\nlines")]
    )
    sf_incidents = write_source_csv(
        tmp_path, "sf_incidents", [sf(address="two\nlines")]
    )
    firehouses = write_source_csv(
        tmp_path, "nyc_firehouses", [{"borough": "Bronx", "zipcode": "00123"}]
    )
    traffic = write_source_csv(tmp_path, "traffic_counts", [reading()])
    for command in (
        ["boroughs", incidents, firehouses, traffic, str(tmp_path / "out")],
        ["nyc-zips", incidents, firehouses],
        ["sf-zips", sf_incidents],
        ["run", "borough_incidents_clean", str(tmp_path)],
    ):
        assert main([*command, "--csv-option", "multiLine=true"]) == 0
        assert main(command) == 1 and "multiLine=true" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("options", "mean"),
    [
        ([], 250),
        (["--years", "2024", "2024"], 77),
        (["--fence-factor", "20"], 1000),
        (["--time-zone", "America/New_York"], 280),
    ],
)
def test_borough_command_applies_custom_settings(spark, tmp_path, options, mean):
    dst_transition_incident = nyc(4000, alarm=datetime(2021, 3, 14, 1, 58))
    rows = [*map(nyc, (100, 200, 300, 400)), nyc(77, alarm=NOON.replace(year=2024))]
    incidents = write_source_csv(
        tmp_path, "nyc_incidents", [*rows, dst_transition_incident]
    )
    firehouses = write_source_csv(tmp_path, "nyc_firehouses", [{"borough": "Bronx"}])
    traffic = write_source_csv(tmp_path, "traffic_counts", [reading()])
    assert (
        main(["boroughs", incidents, firehouses, traffic, str(tmp_path), *options]) == 0
    )
    assert (
        float(read_csv_records(tmp_path / "borough_response")[0]["mean_response_s"])
        == mean
    )
    assert len(read_csv_records(tmp_path / "yearly_traffic")) == (
        "--years" not in options
    )


def test_zip_reports_apply_custom_settings(spark, tables):
    pre_dst_alarm = datetime(2021, 3, 14, 1, 58)
    data_dir = tables(
        nyc_incidents=[nyc(4000, alarm=pre_dst_alarm)] * 1000,
        sf_incidents=[*map(sf, (100, 200, 300, 400)), sf(4000, alarm=pre_dst_alarm)]
        * 300,
    )
    for job, settings, expected_mean in (
        (nyc_zip_located, Settings(time_zone="America/New_York"), 400),
        (sf_zip_located, Settings(time_zone="America/Los_Angeles"), 280),
        (sf_zip_located, Settings(fence_factor=20), 1000),
    ):
        assert collect_sorted_rows(
            job(spark, data_dir, settings=settings), "mean_response_s"
        ) == [(expected_mean,)]
    assert main(["run", "response_cube", data_dir, "--fence-factor", "3"]) == 1


def test_read_csv_rejects_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_overwrite_removes_stale_year_partitions(spark, tables, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for years in ((2014, 2015), (2015, 2016)):
        data_dir = tables(
            nyc_incidents=[nyc(alarm=NOON.replace(year=year)) for year in years]
        )
        borough_year_traffic_report(spark, data_dir, str(tmp_path))
    partition_dirs = sorted((tmp_path / "borough_year_traffic").glob("year=*"))
    assert [path.name for path in partition_dirs] == ["year=2015", "year=2016"]
    assert read_csv_records(partition_dirs[0])[0]["borough"] == "Bronx"


def test_rejected_rows_are_quarantined_unchanged(spark, tables, tmp_path):
    rejects = {
        "bad_borough": nyc(borough_label="BRONX", incident_type=None),
        "missing_field": nyc(cleared_text=None, alarm_text="n/a"),
        "bad_alarm": nyc(alarm_text="n/a"),
        "out_of_years": nyc(alarm=NOON.replace(year=2012), arrival_text="n/a"),
        "bad_arrival": nyc(arrival_text=""),
        "too_fast": nyc(-5),
        "too_slow": nyc(301),
    }
    rows = [{**row, "remarks": outcome} for outcome, row in rejects.items()]
    data_dir = tables(nyc_incidents=rows + [nyc(cleared_text="n/a")] * 5)
    funnel_df = borough_cleaning_funnel(spark, data_dir, str(tmp_path))
    assert dict(collect_sorted_rows(funnel_df, "outcome", "row_count")) == {
        **dict.fromkeys(rejects, 1),
        "kept": 5,
    }
    source_rows = pq.read_table(f"{data_dir}/nyc_incidents.parquet").slice(
        0, len(rejects)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "rejected_incidents"))
    assert_same_rows(
        quarantine_df, source_rows.append_column("outcome", source_rows["remarks"])
    )


def test_map_command_reads_city_specific_summary_schemas(spark, tables, tmp_path):
    data_dir = tables(
        nyc_incidents=[nyc(400)] * 1000 + [nyc(zipcode="10001")] * 1000,
        sf_incidents=[sf(200)] * 4000 + [sf(200, zipcode="94001")] * 1000,
        nyc_firehouses=[{"zipcode": "01234", "longitude": -74.0, "latitude": 40.5}],
    )
    nyc_zip_located(spark, data_dir, str(tmp_path))
    sf_zip_located(spark, data_dir, str(tmp_path))
    summary_paths = [tmp_path / "nyc_zip_summary", tmp_path / "sf_zip_summary"]
    assert list(read_csv_records(summary_paths[0])[0])[-3:] == [
        "Number of Stations",
        "Longitude",
        "Latitude",
    ]
    assert list(read_csv_records(summary_paths[1])[0].items())[-1] == (
        "Number of Stations",
        "",
    )

    assert main(["map", *map(str, summary_paths), str(tmp_path)]) == 0
    marker_columns = ("zipcode", "marker_size", "color_value")
    records = read_csv_records(tmp_path / "map_markers")
    markers = sorted([record[name] for name in marker_columns] for record in records)
    assert markers == [["01234", "25.0", "1.0"], ["94000", "50.0", "0.0"]]
    profile = [
        list(record.values())
        for record in read_csv_records(tmp_path / "summary_profile")
    ]
    assert len(profile) == 18 and ["nyc", "longitude", "double", "2", "1"] in profile


def test_geojson_features_match_markers(spark, awkward_dir, tmp_path):
    zip_map_geojson(spark, awkward_dir, str(tmp_path))
    part_files = (tmp_path / "map_features").glob("part-*")
    features = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    markers = run_sql(
        f"{map_sql.ZIP_MAP_MARKERS} ORDER BY city", awkward_dir
    ).to_pylist()
    features.sort(key=lambda feature: feature["properties"]["city"])
    assert len(markers) == 2
    for feature, marker in zip(features, markers, strict=True):
        point = pytest.approx([marker.pop("longitude"), marker.pop("latitude")])
        assert feature["geometry"] == {"type": "Point", "coordinates": point}
        assert feature["properties"] == pytest.approx(marker)


def test_ingest_rerun_overwrites_records_and_quarantine(spark, tables, tmp_path):
    # The malformed lines are synthetic.
    for file_name in ("old.csv", "new.csv"):
        lines = make_csv_line_rows(
            file_name, "ZIP_CODE,IM_INCIDENT_KEY", "00123,7", '"broken,8'
        )
        incident_csv_ingest(spark, tables(export_lines=lines), str(tmp_path))
    records_df = spark.read.parquet(str(tmp_path / "incident_records"))
    assert collect_sorted_rows(records_df, "file_name", "incident_id", "zipcode") == [
        ("new.csv", 7, "00123")
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert collect_sorted_rows(rejected_df) == [
        ("new.csv", 3, "malformed", '"broken,8')
    ]


def test_replace_partitions_overwrites_only_matching_city_and_year(
    spark, tables, tmp_path
):
    data_dir = tables(
        nyc_incidents=[nyc(), nyc(alarm_text=None)], sf_incidents=[sf(), sf(100)]
    )
    incidents_conformed(spark, data_dir, str(tmp_path))
    conformed_df = incidents_conformed(spark, data_dir, str(tmp_path))
    assert conformed_df.count() == 4
    replace_partitions(
        materialize(conformed_df.filter("response_s = 100")), str(tmp_path)
    )
    result_df = spark.read.parquet(str(tmp_path / "incidents"))
    expected = [("nyc", None, None), ("nyc", 2020, 300), ("sf", 2020, 100)]
    assert collect_sorted_rows(result_df, "city", "year", "response_s") == expected


def test_map_tiles_are_partitioned_by_zoom(spark, tables, tmp_path):
    incident_map_tiles(spark, tables(sf_incidents=[sf()]), str(tmp_path))
    tiles_df = spark.read.parquet(str(tmp_path / "map_tiles" / "zoom=3"))
    assert collect_sorted_rows(tiles_df, "tile_x", "tile_y", "incident_count") == [
        (1, 3, 1)
    ]


def test_run_command_writes_result_and_list_describes_job(
    spark, tables, tmp_path, capsys
):
    data_dir = tables(nyc_incidents=[nyc()])
    assert main(["run", "alarm_level_census", data_dir, "--output", str(tmp_path)]) == 0
    result = pq.read_table(tmp_path / "alarm_level_census")
    assert result["severity"].to_pylist() == ["Standard Alarm"]
    assert main(["list"]) == 0
    assert "An audit of the severity mapping" in capsys.readouterr().out


def test_zip_commands_write_reports(spark, tmp_path):
    output_args = ["--output", str(tmp_path)]
    firehouses = write_source_csv(tmp_path, "nyc_firehouses", [{"zipcode": "00123"}])
    nyc_incidents = write_source_csv(tmp_path, "nyc_incidents", [nyc()])
    sf_incidents = write_source_csv(tmp_path, "sf_incidents", [sf()])
    assert main(["nyc-zips", nyc_incidents, firehouses, *output_args]) == 0
    assert main(["sf-zips", sf_incidents, "--station", "1=00123", *output_args]) == 0
    for report_name in ("nyc_zip_report", "sf_zip_report"):
        (record,) = read_csv_records(tmp_path / report_name)
        assert list(record.values()) == ["00123", "", "", "", "", "", "1"]
