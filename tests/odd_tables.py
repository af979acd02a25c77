"""Build a small edge-case dataset. All data, including people and corrupt records, is synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dayloom.schemas import (
    CUSTOMER_COLUMN_NAMES,
    FORUM_POST_SCHEMA,
    SERVICE_REQUEST_SCHEMA,
)

BOM = "\N{BYTE ORDER MARK}"
TEXT, MOMENT = pa.string(), pa.timestamp("us")
REQUEST_HEADER = ",".join(SERVICE_REQUEST_SCHEMA.names)
CUSTOMER_HEADER = ",".join(CUSTOMER_COLUMN_NAMES)


def _make_files_schema(content_dtype):
    return pa.schema(
        {"file_path": TEXT, "modified_at": MOMENT, "content": content_dtype}
    )


_S3_ENTITY_TYPE = pa.struct(
    {"bucket": pa.struct({"name": TEXT}), "object": pa.struct({"key": TEXT})}
)

SCHEMAS = {
    "event_lines": pa.schema(
        dict(
            folder=TEXT,
            file_name=TEXT,
            line_no=pa.int64(),
            arrived_at=MOMENT,
            line=TEXT,
        )
    ),
    "work_events": pa.schema(
        {
            "dt": pa.date32(),
            "user_pseudo_id": TEXT,
            "event_timestamp": MOMENT,
            "event_name": TEXT,
            "device": pa.struct({"platform": TEXT, "app_version": TEXT}),
            "event_params": pa.list_(pa.struct({"key": TEXT, "value": TEXT})),
        }
    ),
    "app_users": pa.schema({"user_pseudo_id": TEXT, "is_paid_user": pa.bool_()}),
    "upload_files": _make_files_schema(pa.binary()),
    "customer_files": _make_files_schema(pa.binary()),
    "transfer_files": _make_files_schema(TEXT),
    "comment_files": _make_files_schema(TEXT),
    "text_files": _make_files_schema(TEXT),
    "upload_notices": pa.schema(
        dict(
            notice_id=pa.int64(),
            notified_at=MOMENT,
            bucket=TEXT,
            name=TEXT,
            content_type=TEXT,
        )
    ),
    "customer_notices": pa.schema(
        dict(
            notice_id=pa.int64(),
            notified_at=MOMENT,
            records=pa.list_(pa.struct({"s3": _S3_ENTITY_TYPE})),
        )
    ),
    "transfer_configs": pa.schema(
        dict(
            transfer_name=TEXT,
            source_prefix=TEXT,
            destination_table=TEXT,
            skip_rows=pa.int32(),
        )
    ),
    "documents": pa.schema(
        dict(doc_id=pa.int64(), text=TEXT, lang=TEXT, source=TEXT, n_chars=pa.int64())
    ),
}

# Valid object store keys that a file system or Spark's file listing does not support.
EDGE_CASE_FILE_NAMES = [
    "_hidden.csv",
    ".dot.csv",
    "../up.csv",
    "a:b*[c]{d}?.csv",
    "50% + more.csv",
    "%%41.csv",
    "受付 一覧.csv",
    "both",
    "both/under.csv",
    "trailing/",
    "two//slashes.csv",
    "line\nbreak.csv",
    "copy._COPYING_",
    "long" * 150 + ".csv",
]


def make_march_timestamp(day, *time_parts):
    return datetime(2024, 3, day, *time_parts)


def event_line(user, **fields):
    return json.dumps({"user_pseudo_id": user, **fields})


def make_request_line(key, **values):
    return ",".join(
        {"unique_key": key, **values}.get(name, "")
        for name in SERVICE_REQUEST_SCHEMA.names
    )


def make_notice_entry(bucket, key):
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def _make_event_lines():
    full_event = event_line(
        "paid",
        event_timestamp=1710460800123456,
        event_name=" open\n🎲 ",
        device={"platform": "web", "app_version": None, "unknown": 1},
        event_params=[{"key": "a", "value": ""}, None, {"value": '"\\'}],
    )
    valid_lines = [
        full_event,
        full_event,
        event_line(
            "free", event_timestamp="1710460800000000", event_name="x", event_params=[]
        ),
        event_line("mixed", event_timestamp=1.5, device={}),
        event_line("unflagged", event_timestamp=-1, device=None),
        event_line("", event_timestamp={"nested": [1]}, event_name="after"),
        *(
            event_line(user)
            for user in (42, -7, 1.5, True, None, ["paid"], "1.50", "PAID", "who")
        ),
        '{"referrer": {"user_pseudo_id": "idle"}}',
        ' { "user\\u005fpseudo_id" : "tw\\u0069ce" }\t',
        "{}",
    ]
    invalid_lines = [
        "",
        "  ",
        "null",
        "7",
        '"ping"',
        f"[{full_event}]",
        full_event[:-9],
        full_event[3:],
        "{'a': 1}",
    ]
    invalid_lines += [
        event_line("idle") + suffix for suffix in (" x", "{}", ",{}", "]}")
    ]
    files = [
        ("20240315", "a.json.gz", make_march_timestamp(15, 8), valid_lines),
        (
            "20240315",
            "_late: 1.json.gz",
            make_march_timestamp(15, 17, 0, 0, 1),
            [event_line("half")],
        ),
        (
            "20240315",
            "b.json.gz.tmp",
            make_march_timestamp(15, 9),
            [event_line("idle"), "cut {"],
        ),
        (
            "20240316",
            "a.json.gz",
            make_march_timestamp(16, 17),
            [*invalid_lines, *valid_lines[1:4], event_line("true")],
        ),
        ("20240316", "B.JSON.GZ", make_march_timestamp(16, 9), [event_line("idle")]),
        ("20240302", "late.json.gz", make_march_timestamp(19), [event_line("paid")]),
        ("20240303", "junk.json.gz", make_march_timestamp(3), ["junk"]),
        ("20240304", "𠀋.json.gz", make_march_timestamp(4), [event_line("who")]),
        ("20240304", "ｱ.json.gz", make_march_timestamp(6), [event_line("who")]),
    ]
    for folder in (
        "20240230",
        "2024313",
        "2024-03-05",
        "00000101",
        "２０２４０３０５",
        "..",
        "",
    ):
        files.append(
            (folder, "a.json.gz", make_march_timestamp(5), [event_line("idle")])
        )
    return [
        (folder, name, 3 * i + 1, arrived_at, line)
        for folder, name, arrived_at, lines in files
        for i, line in enumerate(lines)
    ]


def _make_work_events():
    day_offsets_by_user = {
        "paid": [0, 0, 1, 7, 8, 37, 38, 70],
        "free": [1, 30, 31],
        "mixed": [0, 6],
        "twice": [6, 7],
        "half": [7],
        "unflagged": [1, 2],
        "": [2, 30],
        "PAID": [0, 70],
        " paid": [2],
        "FREE": [1],
        None: [0, 45, 45],
    }
    devices = [("web", "1.0"), None, (None, None), ("", ' "\r\n')]
    params = [
        [("k", "v"), ("k", None)],
        [],
        None,
        [None, (None, "\\ \N{LINE SEPARATOR}🎲")],
    ]
    hour_offsets = [3, -9, -10, 14, 15, -81, -82, None, -473_400]
    rows = []
    for user, day_offsets in day_offsets_by_user.items():
        for day_offset in day_offsets:
            day = date(2024, 1, 1) + timedelta(day_offset)
            row_index = len(rows)
            hour_offset = hour_offsets[row_index % len(hour_offsets)]
            timestamp = hour_offset and datetime(2024, 1, 1) + timedelta(
                day_offset, 0, row_index, hours=hour_offset
            )
            event_name = ["open", "", "shop", None, "open"][row_index % 5]
            rows.append(
                (
                    day,
                    user,
                    timestamp,
                    event_name,
                    devices[row_index % 4],
                    params[row_index // 2 % 4],
                )
            )
    return rows + rows[:3]


def _make_app_users():
    paid_flags_by_user = {
        "paid": [True],
        "free": [False],
        "mixed": [True, False, None],
        "twice": [True, True],
        "half": [True, None],
        "unflagged": [None, None],
        "idle": [True],
        "Paid ": [False],
        "": [False],
        "42": [True],
        "-7": [False],
        "1.5": [True],
        "1.50": [False],
        "true": [False],
        None: [True, None],
    }
    return [
        (user, flag) for user, flags in paid_flags_by_user.items() for flag in flags
    ]


def _make_csv_edge_cases(header):
    """Return CSV file contents that are either malformed or valid but unusual."""
    return [
        "",
        "\r\n\n",
        header,
        f'{header}\n"never closed\n\n',
        f"{header}\n1\n2\n3\n4\n5\n6\n{header},one too many\n",
        f'\n\n{header}\r\n\r\n"a ""b""\r\nc"tail"s\r\nlone\rreturn\r\r\n""\n \n,\nlast\r',
        '""\n""\nx"y\n',
    ]


def _make_file_rows(prefix, contents):
    return [
        (f"{prefix}{i:02}.csv", make_march_timestamp(10 + i % 3 * 6), content)
        for i, content in enumerate(contents)
    ]


def _make_upload_files():
    valid_line = make_request_line(
        "k1", created_date="2024-02-29 23:59:59", latitude="-1.5e2", city=" NA "
    )
    invalid_line = make_request_line(
        "", close_date="2023-02-29 00:00:00", latitude="1.", longitude="1e999"
    )
    texts = [
        *_make_csv_edge_cases("unique_key,status"),
        f"{BOM}{REQUEST_HEADER}\n{valid_line}\n{valid_line}\n{invalid_line}",
        f'{BOM}"tag",status,,status,tag,unique_key\nold,first,,second,kept\nshort\n',
        f"{BOM}{BOM}City,city\nx,null\n",
        "n,d,b,s,big,e\n007,1,TRUE,1,9223372036854775808\n-0,2.5e-3,false, 2,1\n,,,true,\n",
    ]
    files = _make_file_rows(
        "up/inbox1/", [text.encode() for text in texts] + [b"caf\xe9\n1\n"]
    )
    files += [
        (f"up/inbox1/{name}", make_march_timestamp(1), b"city\nx\n")
        for name in EDGE_CASE_FILE_NAMES
    ]
    for path in (
        "up/inbox10/a.csv",
        "up/inbox1",
        "other/inbox1/00.csv",
        "up/inbox1/a.CSV",
    ):
        files.append((path, make_march_timestamp(2), b"source,unique_key\nweb,k2\n"))
    return files


def _make_upload_notices():
    notices = [
        (*path.split("/", 1), "text/csv") for path, _, _ in _make_upload_files()[:-1]
    ]
    rows = [
        (i, make_march_timestamp(15 + i % 2), *notice)
        for i, notice in enumerate(notices)
    ]
    return [
        *rows,
        *rows[6:9],
        (100, make_march_timestamp(20), "up", "inbox1/07.csv", "application/csv"),
        (
            101,
            make_march_timestamp(20),
            "up",
            "inbox1/08.csv",
            "text/csv; charset=utf-8",
        ),
        (102, make_march_timestamp(21), "up", "inbox1/03.csv", "text/csv"),
        (103, make_march_timestamp(22), "up", "inbox1/gone.csv", "text/csv"),
        (104, make_march_timestamp(23), "up", "inbox1/07.csv", None),
        (105, make_march_timestamp(23), "up", "inbox1/07.csv", "TEXT/CSV"),
        (106, make_march_timestamp(23), "up", "/inbox1/07.csv", "text/csv"),
        (107, make_march_timestamp(23), "up/inbox1", "07.csv", "text/csv"),
        (108, make_march_timestamp(23), "", "", ""),
    ]


def _make_customer_files():
    texts = [
        *_make_csv_edge_cases("顧客 Id,年齢"),
        f"{CUSTOMER_HEADER}\r\n001,表 ｿ,女,-3\r\n1,能,男,２０\r\n001,\\~〜−,,2147483648\r\n,無名,,007",
        '年齢,メモ,顧客 Id,年齢\n41,"一\n二",001,x\n不明,,1\n 5,, 1',
        "顧客 Id,名前\n1,古い\n",
        "顧客 Id,名前\n001,同時\n",
    ]
    misencoded_contents = [
        "名前\n髙①".encode("cp932"),
        f"{BOM}名前\n山".encode(),
        "名前".encode("shift_jis")[:-1],
    ]
    files = _make_file_rows(
        "crm/", [text.encode("shift_jis") for text in texts] + misencoded_contents
    )
    shared_content = "顧客 Id\ntied\n".encode("shift_jis")
    return files + [
        (f"crm/{name}", make_march_timestamp(1), shared_content)
        for name in EDGE_CASE_FILE_NAMES
    ]


def _make_customer_notices():
    entries_per_file = [
        [make_notice_entry(*path.split("/", 1))]
        for path, _, _ in _make_customer_files()
    ]
    secondary_entry = entries_per_file.pop(9)[0]
    entry_lists = [
        *entries_per_file,
        None,
        [],
        [None, secondary_entry],
        [{"s3": None}, {"s3": {"bucket": None, "object": {"key": "07.csv"}}}],
        [make_notice_entry("crm", None), secondary_entry, secondary_entry],
        [make_notice_entry("crm", "gone.csv")],
        entries_per_file[7],
    ]
    rows = [
        (i, make_march_timestamp(1 + i % 28), entries)
        for i, entries in enumerate(entry_lists)
    ]
    return rows + rows[-5:]


def _make_transfer_files():
    newer_ts = "2024-03-02 00:00:00"
    older_ts = "2024-03-01 00:00:00"
    lines = [
        make_request_line(
            "a", last_update_date=newer_ts, location='"(1, ""2"")"', latitude="0.5"
        ),
        "",
        make_request_line("b", status="undated"),
        make_request_line("", status="keyless"),
        make_request_line("c", close_date="2024-03-01 24:00:00", latitude="x"),
        make_request_line("d", longitude="+1"),
        make_request_line("e") + ",",
        '"open',
        " ",
        make_request_line("b", status="later line", map_tile="ends in\r"),
    ]
    stale_line = make_request_line("a", last_update_date=older_ts, status="stale")
    return [
        (
            "x/daily/1.csv",
            make_march_timestamp(15, 23, 59, 59),
            "\r\n".join([REQUEST_HEADER, *lines]),
        ),
        (
            "x/daily/north/2.csv",
            make_march_timestamp(16),
            f"\n{REQUEST_HEADER}\n{stale_line}\n{stale_line}\n",
        ),
        ("x/daily/empty.csv", make_march_timestamp(17), ""),
        (
            "x/dump_/3.csv",
            make_march_timestamp(1),
            BOM + make_request_line("b", last_update_date=older_ts),
        ),
        ("x/dumpX/unclaimed.csv", make_march_timestamp(1), lines[0]),
        *(
            (f"x/dump_/{name}", make_march_timestamp(20), make_request_line("tied"))
            for name in EDGE_CASE_FILE_NAMES
        ),
    ]


def _make_comment_files():
    reply_chain = "".join(f"{post_id - 1},{post_id}\n" for post_id in range(101, 111))
    return _make_file_rows(
        "forum/",
        [
            *_make_csv_edge_cases("by,text"),
            ",".join(FORUM_POST_SCHEMA.names)
            + '\nann,-0,1e3,NA,null,,"<p>\\""\n1,2\n",,TRUE,no,,100,\n',
            f"{BOM}parent,id\n{reply_chain}",
            "id,parent,id\n1,1\n2,3\n3,4\n4,2\n5,4\n6,999\n7,6\n7,\n7,110\n,1\n8,x\n9,8,0\n",
            "only_header",
        ],
    )


def _make_text_files():
    texts = [
        "",
        "\n",
        "a\r\n\r\nA\n\nno ending",
        " two\t words \r\r\nlone\rreturn\x0c\N{LINE SEPARATOR}\x85\nends in\r",
        "\N{CYRILLIC SMALL LETTER A} ａ á\na\N{COMBINING ACUTE ACCENT}\n",
        "x\xa0y\N{IDEOGRAPHIC SPACE}z\n",
        f'{BOM}"q",\\\x00\n \t \n' + "long " * 30_000,
    ]
    edge_case_files = [
        (name, make_march_timestamp(1), "same\nsame\n") for name in EDGE_CASE_FILE_NAMES
    ]
    return _make_file_rows("notes/", texts) + edge_case_files


def _make_documents():
    texts = [
        "",
        None,
        " NA ",
        "null",
        'a,"b"\r\nc\rd\n',
        '"',
        "\\",
        '\\"',
        "#x",
        "\x00🎲",
        BOM,
    ]
    texts.append('"line",\n' * 20_000)
    return [
        (n, text, text and "en", "", len(text or "") or None)
        for n, text in enumerate(texts)
    ]


def make_edge_case_tables():
    return {
        "event_lines": _make_event_lines(),
        "work_events": _make_work_events(),
        "app_users": _make_app_users(),
        "upload_files": _make_upload_files(),
        "upload_notices": _make_upload_notices(),
        "customer_files": _make_customer_files(),
        "customer_notices": _make_customer_notices(),
        "transfer_files": _make_transfer_files(),
        "transfer_configs": [
            ("daily", "x/daily/", "requests", 1),
            ("north's \\ {0}", "x/daily/north/", "Requests", 2),
            ("dump", "x/dump_", "old requests", None),
            ("dump again", "x/dump_/3", "old requests", -1),
            ("too eager", "x/daily/1", "eager", 4),
            ("idle", "y/", "unused", 2),
        ],
        "comment_files": _make_comment_files(),
        "text_files": _make_text_files(),
        "documents": _make_documents(),
    }


def write_table(path: Path, table_name: str, rows) -> str:
    """Write row tuples to a Parquet file using the schema for `table_name`."""
    schema = SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(path)


def write_data_folder(folder: Path, tables) -> str:
    """Write every table in `SCHEMAS` to `folder`. Tables not in `tables` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
