"""Tests for reading course documents from a directory. The malformed documents are synthetic."""

import json

from cratewise.plans.courses.catalog import track_summaries
from tests.awkward_tables import make_records
from tests.support import collect_sorted_tuples


def test_files_are_summarized_or_quarantined_with_reason(spark, empty_dir, tmp_path):
    text_fields = {
        "title": "é" * 200_000,
        "subtitle": None,
        "description": "a\nb",
        "icon": "🧊",
        "color": "",
    }
    valid_track = {
        "id": "whole",
        **text_fields,
        "estimatedMinutes": 5,
        "steps": [{}, {}],
    }
    tracks = [
        {key: value for key, value in valid_track.items() if key not in ("id", "icon")},
        valid_track,
        {**valid_track, "id": "stepless", "steps": None},
        {**valid_track, "participantCount": None},
    ]
    (tmp_path / "1.json").write_text(
        json.dumps({"tracks": tracks}, indent=2), encoding="utf-8-sig"
    )
    for name, body in {
        "2.json": '{"tracks": [',
        "3.json": "",
        "4.json": "{}",
        "5.txt": "?",
    }.items():
        (tmp_path / name).write_text(body)
    (tmp_path / "no número.json").write_text('{"tracks": []}')

    summaries_df = track_summaries(
        spark, empty_dir, json_folder=str(tmp_path), namespace="from_files"
    )
    assert collect_sorted_tuples(summaries_df) == [
        (1, 2, "whole", *text_fields.values(), 5, 2, 0),
        (1, 4, "whole", *text_fields.values(), 5, 2, None),
    ]
    assert collect_sorted_tuples(spark.table("from_files.quarantine_tracks")) == [
        (1, 1, None, "missing_keys: id, icon"),
        (1, 3, "stepless", "null_steps"),
        (2, None, None, "malformed_body"),
        (3, None, None, "malformed_body"),
        (4, None, None, "no_tracks_array"),
    ]


def test_json_envelope_injection_is_quarantined_as_malformed(
    spark, data_folder, namespace
):
    valid_body = '{"tracks": []}'
    suffixes = [
        '],"x":[',
        '],"x":[0',
        f'],"values":[{valid_body}',
        '],"complete":true}',
        ',{}],"x":[0',
    ]
    data_dir = data_folder(
        track_documents=make_records(
            "doc_id body", *enumerate(valid_body + suffix for suffix in suffixes)
        )
    )
    track_summaries(spark, data_dir, namespace=namespace)
    reasons_df = spark.table(f"{namespace}.quarantine_tracks").select("reason")
    assert collect_sorted_tuples(reasons_df) == [("malformed_body",)] * len(suffixes)
