import json

from netlens.jobs.response_import import (
    IPAM_FIELD_NAMES,
    SOURCE_KINDS,
    import_responses,
)
from netlens.plans.addresses import ipam_cidr_entries
from netlens.sources.tables import read_table
from tests.support import assert_tables_equal, run_reference_query, read_rows


def save(folder, kind, origin, page, body):
    (folder / kind / origin).mkdir(parents=True, exist_ok=True)
    (folder / kind / origin / f"{page:05d}.json").write_text(json.dumps(body, indent=1))


def write_api_responses(folder, table_name, rows):
    """Write a table as paginated responses from its source system's API, with IDs as strings."""
    aliases = IPAM_FIELD_NAMES.get(table_name, {})
    for rank in {row.get("source_rank") for row in rows}:
        records = [
            {
                aliases.get(name, name): str(value) if isinstance(value, int) else value
                for name, value in row.items()
            }
            for row in rows
            if row.get("source_rank") == rank
        ]
        page_size = len(records) // 3 + 1
        for offset in range(0, len(records), page_size):
            page = records[offset : offset + page_size]
            body = {"result": page} if rank is None else {"success": True, "data": page}
            save(folder, SOURCE_KINDS[table_name], str(rank), offset, body)


def test_tables_round_trip_through_saved_responses(spark, awkward_data, tmp_path):
    responses_dir = tmp_path / "responses"
    data_dir = str(tmp_path / "data")
    for table_name in SOURCE_KINDS:
        write_api_responses(
            responses_dir, table_name, read_rows(awkward_data, table_name)
        )
    save(
        responses_dir,
        "host_response",
        "None",
        99_999,
        {"result": [{"hostid": "not a number"}]},
    )
    save(
        responses_dir, "subnets", "0", 99_999, {"success": False, "data": [{"id": "9"}]}
    )

    assert import_responses(spark, str(responses_dir), data_dir) == [
        "saved_payloads",
        *SOURCE_KINDS,
    ]
    for table_name in SOURCE_KINDS:
        assert_tables_equal(
            *(
                read_table(spark, folder, table_name).drop("pos")
                for folder in (data_dir, awkward_data)
            )
        )
    expected = run_reference_query("ipam_cidr_entries", awkward_data).drop_columns(
        "pos"
    )
    assert_tables_equal(ipam_cidr_entries(spark, data_dir).drop("pos"), expected)

    save(tmp_path / "outage", "host_response", "monitor", 0, {"error": "unavailable"})
    assert import_responses(spark, str(tmp_path / "outage"), data_dir) == [
        "saved_payloads"
    ]
    assert read_table(spark, data_dir, "mon_hosts").count() == len(
        read_rows(awkward_data, "mon_hosts")
    )
