"""Edge-case input tables. All data is synthetic, including the malformed JSON and error messages."""

import json

from tests.builders import (
    make_api_call,
    make_day,
    make_document,
    flat_row,
    make_history_row,
    hour,
    landed,
    make_notice,
    make_task_run,
    make_upload,
)

_VALID_DOCUMENT = make_document()
_LOCATION = {"country": "Aland", "region": "Shapes", "localtime": "2024-03-28 9:00"}
_HOUR_START_EPOCH = 1711670400
_UNSAFE_PLACES = ["", "../out", "_a:b*", "ü" * 300]


def _make_document_with_sections(**sections):
    return json.dumps({"location": _LOCATION, **sections})


def _make_observation_document(
    fetched_epoch, observed_epoch, observed_temp_c, *hours, **location
):
    current = {"last_updated_epoch": observed_epoch, "temp_c": observed_temp_c}
    return make_document(
        make_day(*hours),
        region="Scored",
        localtime_epoch=fetched_epoch,
        current=current,
        **location,
    )


DOCUMENTS = [
    _VALID_DOCUMENT,
    _VALID_DOCUMENT,
    make_document(
        make_day(hour(), hour("2024-03-29 01:00")),
        make_day(hour("2024-03-30 00:00"), sunrise="06:01 AM"),
        region="Two",
    ),
    make_document(
        make_day(
            hour(
                temp_c=" 7 ",
                uv="1e1",
                cloud="+3",
                humidity="12.345",
                wind_kph=12.0,
                vis_km="12.0",
            )
        )
    ),
    make_document(
        make_day(
            hour(
                "2024-03-10 2:30",
                wind_dir={"from": ["N", 1]},
                time_epoch=True,
                snow_cm=1,
            )
        ),
        region="",
    ),
    make_document(region=None),
    make_document(region="Südost 東", localtime=7),
    _make_document_with_sections(),
    _make_document_with_sections(forecast=None),
    _make_document_with_sections(forecast={"forecastday": []}),
    _make_document_with_sections(forecast={"forecastday": "soon"}),
    _make_document_with_sections(
        forecast={
            "forecastday": [
                None,
                3,
                {"astro": {}},
                {"date": 5, "astro": None, "hour": None},
            ]
        }
    ),
    _make_document_with_sections(
        forecast={
            "forecastday": {
                "b": make_day(),
                "a": {"hour": {"0": hour(), "1": None, "2": 4}},
            }
        }
    ),
    _make_document_with_sections(
        Current=1, alerts={"a.b": [[], [{}], [["x", False]]], "": None}
    ),
    json.dumps({"location": None, "forecast": {"forecastday": [make_day()]}}),
    json.dumps({"location": "here"}),
    json.dumps({"Location": _LOCATION, "forecast": {"forecastday": [make_day()]}}),
    json.dumps({"error": {"code": 1006}}),
    f"[{_VALID_DOCUMENT}]",
    "{}",
    "[]",
    "null",
    "-1.5",
    '"text"',
    _make_observation_document(
        100,
        100,
        1,
        hour(time_epoch=_HOUR_START_EPOCH, temp_c=4),
        hour(time_epoch=_HOUR_START_EPOCH + 3600, temp_c=6),
    ),
    _make_observation_document(
        200,
        200,
        1,
        hour(time_epoch=_HOUR_START_EPOCH, temp_c=2),
        hour(time_epoch=_HOUR_START_EPOCH, temp_c=3),
        lat=1.50,
    ),
    _make_observation_document(
        300,
        300,
        1,
        hour(time_epoch=_HOUR_START_EPOCH + 1800, temp_c=9),
        hour(time_epoch=_HOUR_START_EPOCH, temp_c="8"),
    ),
    _make_observation_document(
        _HOUR_START_EPOCH,
        _HOUR_START_EPOCH,
        2.5,
        hour(time_epoch=_HOUR_START_EPOCH, temp_c=20),
        lon=2.0,
    ),
    _make_observation_document(
        _HOUR_START_EPOCH + 4000,
        _HOUR_START_EPOCH + 3600,
        5,
        hour(time_epoch=_HOUR_START_EPOCH + 3600, temp_c=30),
    ),
    _make_observation_document(None, _HOUR_START_EPOCH + 5400, -1),
    _make_observation_document(None, _HOUR_START_EPOCH + 7200, 0),
    _make_observation_document(None, _HOUR_START_EPOCH + 10, "3"),
]

_UNCONVERTIBLE = make_document(make_day(hour(temp_c="N/A")), region="Poisoned")

BODIES = [
    json.dumps(json.loads(_VALID_DOCUMENT), indent=2),
    f"{_VALID_DOCUMENT}\r\n\r\n{make_document(region='Second')}\n \t\n{_VALID_DOCUMENT}\n",
    f"{_VALID_DOCUMENT}\n{_VALID_DOCUMENT[:-9]}",
    f"{_VALID_DOCUMENT} trailing",
    f"{_VALID_DOCUMENT}{_VALID_DOCUMENT}",
    f"{_VALID_DOCUMENT}]",
    "1\n2\nnull",
    "1\n[\n2",
    "1,2",
    '1],"x"',
    '{"a": 1, "a": 2}',
    '{"a": {"b": 1, "b": 1}}\n{"a": 1}',
    "{'a': 1}",
    "<html>resting</html>",
    "",
    " \t\r\n\n",
]

_VALID_NUMBERS = [
    "-12.345",
    "12.344",
    " 7 ",
    "+3",
    "1e1",
    "2.5E-1",
    ".5",
    "5.",
    "9999999999.994",
    "00012",
]
_INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "12,5",
    "1|2",
    "true",
    "7 km",
    "9999999999.995",
    "1e10",
    "--",
    ".",
    "1e",
    "１２",
    "7\n",
]
_INVALID_TIMES = [
    "",
    "n/a",
    "2024-02-30 10:00",
    "2024-04-03 24:00",
    "2024-04-03",
    "2024-04-03 10:00:00",
    "2024-4-3 1:00",
]

_FLAT_ROWS = [
    flat_row(),
    flat_row(),
    flat_row(filename="b.json", temp_c=None, latitude="1.50"),
    flat_row(filename="～.json", time="2024-03-10 2:30", temp_c="1"),
    flat_row(filename="\U0001f600.json", time="2024-03-10 02:30", temp_c="2"),
    flat_row(
        "",
        country="",
        local_time=" ",
        latitude=None,
        longitude=None,
        wind_dir="",
        moon_phase="  ",
        moonset="\t",
    ),
    flat_row("Edited", time="2024-03-11 00:00"),
    *(
        flat_row("Numbers", time=f"2024-03-29 {n}:00", temp_c=text, uv=text)
        for n, text in enumerate(_VALID_NUMBERS)
    ),
    *(
        flat_row(temp_c="N/A", **{name: None})
        for name in ("country", "local_time", "time")
    ),
    flat_row(None, time=None),
    flat_row("Deleted", temp_c="N/A", metadata_action="DELETE"),
    flat_row("Deleted", "2024-03-20 08:00", metadata_action="DELETE"),
    flat_row(loaded="2024-03-29 08:20:00", temp_c="11"),
    flat_row(loaded="2024-03-29 08:20:00.000001", temp_c="11.001"),
    flat_row(loaded="2024-03-30 03:00", temp_c=None),
    flat_row(loaded="2024-03-30 14:00", temp_c=None),
    flat_row(loaded="2024-03-31 08:00", temp_c="11"),
    flat_row(None, "2024-04-01 08:00"),
    *(
        flat_row("Poisoned", "2024-04-02 08:00", temp_c=text, windchill_f=text)
        for text in _INVALID_NUMBERS
    ),
    *(flat_row("Stale", "2024-04-02 08:00", time=text) for text in _INVALID_TIMES),
    flat_row(
        "South", "2024-04-02 08:00", latitude="x", filename="c.json", temp_c="NaN"
    ),
    flat_row(None, "2024-04-02 08:00"),
    flat_row("South", "2024-04-03 08:00"),
]

_HISTORY_ROWS = [
    make_history_row(
        loaded="2024-03-10 08:20",
        closed="2024-03-13 08:20",
        localtime_epoch="300",
        temp_c="4",
    ),
    make_history_row(
        loaded="2024-03-13 08:20",
        closed="2024-03-13 14:20",
        localtime_epoch="x",
        temp_c=None,
    ),
    make_history_row(
        loaded="2024-03-13 14:20",
        closed="2024-03-20 00:00",
        localtime_epoch="200",
        temp_c="4",
    ),
    make_history_row(
        loaded="2024-03-20 00:00",
        localtime_epoch="1234567890123",
        precip_mm="1.25",
        gust_kph="9",
    ),
    make_history_row(
        loaded="2024-03-20 00:00",
        localtime_epoch="200",
        dw_source_create_nm="a.json",
        temp_c="7",
    ),
    make_history_row(
        loaded="2024-03-20 00:00",
        time="2024-03-29 00:00",
        sunrise="12:05 AM",
        sunset="12:05 PM",
    ),
    make_history_row(
        loaded="2024-03-20 00:00",
        time="2024-03-29 00:00",
        sunrise="11:59 PM",
        sunset="01:00 AM",
    ),
    make_history_row(
        "Edited",
        "2024-03-01 08:20",
        moonrise="No moonrise",
        moonset="00:10 AM",
        sunset="6:00 PM",
    ),
    make_history_row("Edited", "2024-03-02 08:20:00.5", dw_current_version_ind=None),
    make_history_row(
        "Edited",
        "2024-03-03 08:20",
        dw_current_version_ind=False,
        dw_logical_delete_ind=None,
    ),
    make_history_row(
        "Edited", "2024-03-04 08:20", "2024-03-21 08:20", dw_current_version_ind=True
    ),
    make_history_row("Edited", "2024-03-09 08:20", "2024-03-02 08:20"),
    make_history_row(
        "Edited",
        "2024-03-11 08:20",
        dw_last_update_ts="2024-03-22 00:00",
        dw_logical_delete_ind=True,
    ),
    make_history_row("Synced", "2024-03-23 08:20", "2024-03-24 00:00"),
    make_history_row("Synced", "2024-03-24 00:00", "2024-03-25 08:20"),
    make_history_row("Synced", "2024-03-25 08:20", time="2024-03-25 00:00"),
    make_history_row("Stale", latitude=None, longitude=None, temp_c=None),
    make_history_row("Stale", latitude=None, longitude=None, temp_c=None),
    make_history_row(
        "Stale",
        country="Bland",
        temp_c="-9999",
        humidity="100.01",
        latitude="-90",
        wind_degree="361",
    ),
    *(
        make_history_row(name)
        for name in ("Sélune", "Sélune", " SÉLUNE ", "Selune", "\tSélune", "")
    ),
    make_history_row(
        "Units",
        temp_c="10",
        temp_f="50.2",
        wind_kph="10",
        wind_mph="10",
        vis_km="9999999999",
        vis_miles="6",
    ),
    make_history_row(
        "Units",
        temp_c="10",
        temp_f="50.21",
        wind_kph="10",
        pressure_mb="1016",
        pressure_in="30",
    ),
    *(
        make_history_row("Zones", time=time, timezone_id=zone, time_epoch=epoch)
        for time in ("2024-03-10 02:30", "2024-11-03 01:30", "1969-12-31 23:59:59.5")
        for zone, epoch in [
            ("America/Chicago", "1710059400"),
            ("America/Los_Angeles", "-5"),
            ("Asia/Kathmandu", "12.0"),
            ("EST", "0"),
            ("UTC", None),
            *(
                (unknown_zone, "0")
                for unknown_zone in (
                    "asia/tokyo",
                    "+05:30",
                    "PST",
                    "Nowhere/Unknown",
                    "",
                    None,
                )
            ),
        ]
    ),
    *(
        make_history_row(
            "Whole", time=f"2024-03-11 {n:02}:00", dw_source_create_nm="whole.json"
        )
        for n in range(24)
    ),
    *(
        make_history_row(
            f"Zone {n}",
            time=f"2024-03-{15 + n} 00:00",
            temp_c=n * n,
            humidity=50,
            wind_kph=n,
            feelslike_c=n,
        )
        for n in range(7)
    ),
]

_TASK_RUNS = [
    make_task_run(1, "FAILED", "2024-03-08 09:00", error_message="load table: a: b"),
    make_task_run(2, "SKIPPED", "2024-03-09 09:00"),
    make_task_run(3, "FAILED", "2024-03-10 09:00", error_message="no label:here"),
    make_task_run(5, "SUCCEEDED", "2024-03-11 09:00"),
    make_task_run(6, "FAILED", "2024-03-11 09:00", error_message=": empty"),
    make_task_run(4, "FAILED", "2024-03-11 09:00"),
    make_task_run(7, "CANCELLED", "2024-03-15 06:59:59"),
    make_task_run(8, "SUCCEEDED", "2024-11-02 08:20", "west", "history_load"),
    make_task_run(
        9,
        "FAILED",
        "2024-11-03 09:20",
        "west",
        "history_load",
        error_message="load table: late",
    ),
    make_task_run(10, "SUCCEEDED", "2024-11-04 09:20:00.5", "west", "history_load"),
    make_task_run(11, "SUCCEEDED", "2024-11-03 08:00", "west"),
    make_task_run(
        12,
        "FAILED",
        "2024-04-03 07:30",
        "west",
        "other",
        error_message="unlabelled: truly",
    ),
    make_task_run(13, "EXECUTING", "2024-04-03 08:30:00.000001", "west", "other"),
    *(
        run
        for n, completed_ts in enumerate(
            ["2024-03-10 09:05", "2024-03-10 09:20:00.5", None]
        )
        for run in (
            make_task_run(
                40 + n,
                "SUCCEEDED",
                "2024-03-10 09:00",
                f"pair {n}",
                completed_ts=completed_ts,
            ),
            make_task_run(
                50 + n,
                "SKIPPED",
                "2024-03-10 09:20",
                f"pair {n}",
                "history_load",
                started_ts="2024-03-10 09:20",
            ),
        )
    ),
    *(
        make_task_run(20 + n, "EXECUTING", "2024-04-03 08:30", f"feed {n}")
        for n in range(12)
    ),
]

TABLES = {
    "api_responses": [
        *(make_api_call(n, f"place {n}", text) for n, text in enumerate(DOCUMENTS)),
        *(make_api_call(100 + n, f"body {n}", text) for n, text in enumerate(BODIES)),
        make_api_call(200, "twice", make_document(region="First"), "2024-03-29 06:00"),
        make_api_call(
            202, "twice", make_document(region="Tied"), "2024-03-29 23:59:59.9"
        ),
        make_api_call(
            201, "twice", make_document(region="Lost"), "2024-03-29 23:59:59.9"
        ),
        make_api_call(
            203,
            "twice",
            None,
            "2024-03-29 23:59:59.99",
            http_status=None,
            error_text="no reply within 30 s",
        ),
        *(
            make_api_call(210 + n, place, _VALID_DOCUMENT, "2024-03-30 00:00")
            for n, place in enumerate(_UNSAFE_PLACES)
        ),
        make_api_call(
            220, "poisoned", _UNCONVERTIBLE, "2024-04-02 07:00", http_status=400
        ),
        make_api_call(221, "after", _VALID_DOCUMENT, "2024-04-03 07:00"),
    ],
    "stage_files": [
        *(
            make_upload(n, f"document {n}.json", text)
            for n, text in enumerate(DOCUMENTS)
        ),
        *(
            make_upload(100 + n, f"_body/.{n}.json", text, "2024-03-29 07:00")
            for n, text in enumerate(BODIES)
        ),
        make_upload(201, "mended.json", "{", "2024-03-30 07:00"),
        make_upload(202, "mended.json", _VALID_DOCUMENT, "2024-03-30 07:00"),
        make_upload(200, "mended.json", "{", "2024-03-30 07:00:01.5"),
        make_upload(
            203, "changed.json", make_document(region="Before"), "2024-03-09 12:00"
        ),
        make_upload(
            204, "changed.json", make_document(region="After"), "2024-03-31 07:00"
        ),
        make_upload(205, "a.json", _VALID_DOCUMENT, "2024-03-31 23:59:59.999999"),
        make_upload(206, "gone.json", _UNCONVERTIBLE, "2024-04-02 07:00"),
        *(
            make_upload(
                210 + n,
                f"{place}/forecast_details_2024-{date}.json",
                _VALID_DOCUMENT,
                "2024-04-03 07:00",
            )
            for n, (place, date) in enumerate(
                [
                    ("a/b", "02-27"),
                    ("a/b", "02-30"),
                    ("a/b", "03-02"),
                    ("a/b", "03-03"),
                    ("", "01-01"),
                    ("", "01-03"),
                ]
            )
        ),
    ],
    "file_notices": [
        *(
            make_notice(n, n, "2024-03-28 07:00:01", filename=f"document {n}.json")
            for n in range(len(DOCUMENTS))
        ),
        *(
            make_notice(100 + n, 100 + n, "2024-03-29 07:05:00.9")
            for n in range(len(BODIES))
        ),
        make_notice(200, 202, "2024-03-30 06:59:59.5"),
        make_notice(200, 202, "2024-03-30 06:59:59.5"),
        make_notice(201, 201, "2024-03-30 07:05:01"),
        make_notice(202, 204, "2024-03-31 08:00"),
        make_notice(203, 203, "2024-03-31 08:00"),
        make_notice(204, 203, "2024-03-31 09:00"),
        make_notice(205, 205, "2024-04-01 00:00", "removed"),
        make_notice(206, None, "2024-03-10 02:30", "removed"),
        make_notice(206, None, "2024-03-10 02:30", "removed"),
        make_notice(207, 999, "2024-03-10 03:00"),
        make_notice(208, 206, "2024-04-02 06:59:58.5", "Created"),
    ],
    "forecast_landing": [
        *(landed(text, f"landed {n % 20}.json") for n, text in enumerate(DOCUMENTS)),
        landed(None),
        landed(_UNCONVERTIBLE, "gone.json", metadata_action="DELETE"),
        landed(_VALID_DOCUMENT, created_ts="2024-03-30 00:00"),
        landed(make_document(region="Two"), created_ts="2024-03-31 23:59:59.999999"),
        landed(_UNCONVERTIBLE, created_ts="2024-04-02 07:00"),
        landed(_VALID_DOCUMENT, created_ts="2024-04-03 07:00"),
    ],
    "landing_parked": [
        landed(make_document(region="Parked"), "document 0.json", "2024-03-27 07:00"),
        landed(None),
    ],
    "forecast_flat": _FLAT_ROWS,
    "flat_parked": [
        flat_row("Parked", "2024-03-27 08:00"),
        flat_row(loaded="2024-03-27 08:00", local_time=None),
    ],
    "forecast_history": _HISTORY_ROWS,
    "task_runs": _TASK_RUNS,
}
