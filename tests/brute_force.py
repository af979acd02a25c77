"""Brute-force reference implementations of the file queries, in pure Python without Spark.

Each is named after its query, takes a data directory and returns the expected rows as dicts.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from dayloom.schemas import (
    CUSTOMER_COLUMN_NAMES,
    FORUM_POST_SCHEMA,
    SERVICE_REQUEST_SCHEMA,
)

BOM = "\N{BYTE ORDER MARK}"
CUTOFF = datetime(2024, 3, 16)
REQUEST_TYPES = {
    field.name: field.dataType.simpleString() for field in SERVICE_REQUEST_SCHEMA
}
POST_TYPES = {field.name: field.dataType.simpleString() for field in FORUM_POST_SCHEMA}


@dataclass
class Record:
    fields: list[str]
    raw: str
    first_line: int
    closed: bool


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def lines_of(text):
    *terminated_lines, last_line = text.split("\n")
    return [line.removesuffix("\r") for line in terminated_lines] + (
        [last_line] if last_line else []
    )


def split_records(text):
    records, fields, state = [], [""], "start"
    record_start = pos = 0
    line_no = first_line = 1
    while pos < len(text):
        char = text[pos]
        newline_len = 1 if char == "\n" else 2 if text.startswith("\r\n", pos) else 0
        if state != "quoted" and newline_len:
            if pos > record_start:
                records.append(Record(fields, text[record_start:pos], first_line, True))
            fields, state = [""], "start"
            record_start = pos = pos + newline_len
            line_no = first_line = line_no + 1
            continue
        if state == "quoted" and text.startswith('""', pos):
            fields[-1] += '"'
            pos += 1
        elif char == '"' and state != "plain":
            state = "quoted" if state == "start" else "plain"
        elif char == "," and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += char
            line_no += char == "\n"
            state = "plain" if state == "start" else state
        pos += 1
    if pos > record_start:
        raw = re.sub(r"\r?\n\Z", "", text[record_start:])
        records.append(Record(fields, raw, first_line, state != "quoted"))
    return records


def parse(content, charset="utf-8"):
    """Parse CSV content and return its error code (None if valid), header and rows."""
    if content is None:
        return "missing", None, []
    try:
        text = content if isinstance(content, str) else content.decode(charset)
    except UnicodeDecodeError:
        return "undecodable", None, []
    records = split_records(text.removeprefix(BOM))
    if not records:
        return "no_header", None, []
    if not records[-1].closed:
        return "open_quote", None, []
    header, *rows = (record.fields for record in records)
    if any(len(row) > len(header) for row in rows):
        return "long_record", None, []
    return None, header, rows


def pad_row(row, width):
    return [value or None for value in (row + [""] * width)[:width]]


def value_of(text, kind):
    if not text or kind == "string":
        return text or None
    if kind in ("int", "bigint"):
        limit = 2**31 if kind == "int" else 2**63
        is_valid = re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_valid else None
    if kind == "double":
        is_numeric = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", text)
        return float(text) if is_numeric and math.isfinite(float(text)) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def parse_typed_rows(path, content, column_types, charset="utf-8"):
    _, header, rows = parse(content, charset)
    for record_no, row in enumerate(rows, 1):
        raw_values = dict(
            reversed(list(zip(header, pad_row(row, len(header)), strict=True)))
        )
        values = {
            name: value_of(raw_values.get(name), dtype)
            for name, dtype in column_types.items()
        }
        yield {"file_path": path, "record_no": record_no, **values}


def contents(data_dir, name):
    return {row["file_path"]: row["content"] for row in table(data_dir, name)}


def route_notices(data_dir):
    for notice in table(data_dir, "upload_notices"):
        skip_reason = None if "csv" in (notice["content_type"] or "") else "not_csv"
        skip_reason = (
            skip_reason if notice["name"].split("/")[0] == "inbox1" else "wrong_folder"
        )
        yield {
            **notice,
            "path": f"{notice['bucket']}/{notice['name']}",
            "skip": skip_reason,
        }


def get_accepted_uploads(data_dir):
    files = contents(data_dir, "upload_files")
    return {
        n["path"]: files.get(n["path"])
        for n in route_notices(data_dir)
        if not n["skip"]
    }


def parse_tagged_rows(path, content):
    _, header, rows = parse(content)
    for record_no, row in enumerate(rows, 1):
        columns = header if "tag" in header else [*header, "tag"]
        fields = pad_row(row, len(columns))
        fields[columns.index("tag")] = "ingested"
        yield {
            "file_path": path,
            "record_no": record_no,
            "header": columns,
            "fields": fields,
        }


def iter_valid_csv_uploads(data_dir):
    for file in table(data_dir, "upload_files"):
        error, header, rows = parse(file["content"])
        if file["file_path"].endswith(".csv") and not error:
            yield file, header, rows


def upload_tag_csv_job(data_dir):
    return [
        row
        for file in get_accepted_uploads(data_dir).items()
        for row in parse_tagged_rows(*file)
    ]


def upload_tag_table_job(data_dir):
    files = get_accepted_uploads(data_dir).items()
    return [
        {**row, "tag": "ingested"}
        for file in files
        for row in parse_typed_rows(*file, REQUEST_TYPES)
    ]


stream_upload_append = upload_tag_table_job


def upload_latest_snapshot(data_dir):
    files = get_accepted_uploads(data_dir)
    accepted_notices = [
        notice for notice in route_notices(data_dir) if not notice["skip"]
    ]
    valid_notices = [
        notice for notice in accepted_notices if not parse(files[notice["path"]])[0]
    ]
    latest = max(
        valid_notices, key=lambda n: (n["notified_at"], n["notice_id"]), default=None
    )
    return (
        list(parse_tagged_rows(latest["path"], files[latest["path"]])) if latest else []
    )


stream_upload_snapshot = upload_latest_snapshot


def stream_reupload_replace(data_dir):
    mtimes = {
        row["file_path"]: row["modified_at"] for row in table(data_dir, "upload_files")
    }
    valid_files = {
        path: text
        for path, text in get_accepted_uploads(data_dir).items()
        if not parse(text)[0]
    }
    latest_paths = {}
    for path in sorted(valid_files, key=lambda path: (mtimes[path], path)):
        directory, _, filename = path.rpartition("/")
        latest_paths[directory + "/" + "".join(re.findall("[0-9]", filename)[:-1])] = (
            path
        )
    return [
        {"object_path": object_path, **row}
        for object_path, path in latest_paths.items()
        for row in parse_tagged_rows(path, valid_files[path])
    ]


def upload_any_schema_job(data_dir):
    columns = defaultdict(list)
    cells = []
    dtypes = ("bigint", "double", "boolean", "string")
    for path, content in get_accepted_uploads(data_dir).items():
        _, header, rows = parse(content)
        for record_no, row in enumerate(rows, 1):
            values = {"tag": "ingested"}
            for name, value in zip(header, pad_row(row, len(header)), strict=True):
                values.setdefault(name.encode().lower().decode(), value)
            for name, value in values.items():
                columns[name] += [(path, record_no, value)] if value else []
    for name, non_null_cells in columns.items():
        dtype = next(
            t
            for t in dtypes
            if all(value_of(cell[2], t) is not None for cell in non_null_cells)
        )
        defaults = {f"{t}_value": None for t in dtypes} | {
            "column_name": name,
            "column_type": dtype,
        }
        for path, record_no, value in non_null_cells:
            cell_fields = {
                "file_path": path,
                "record_no": record_no,
                f"{dtype}_value": value_of(value, dtype),
            }
            cells.append(defaults | cell_fields)
    return cells


def upload_outcome_report(data_dir):
    files = contents(data_dir, "upload_files")
    report = []
    delivery_counts = Counter(
        (n["notice_id"], n["path"], n["skip"]) for n in route_notices(data_dir)
    )
    for (notice_id, path, skip_reason), deliveries in delivery_counts.items():
        error, _, rows = parse(files.get(path))
        report.append(
            {
                "notice_id": notice_id,
                "deliveries": deliveries,
                "file_path": path,
                "outcome": skip_reason or error or "loaded",
                "records": None if skip_reason or error else len(rows),
            }
        )
    return report


def csv_head_preview(data_dir):
    return [
        {
            "file_path": file["file_path"],
            "record_no": record_no,
            "header": header,
            "fields": pad_row(row, len(header)),
        }
        for file, header, rows in iter_valid_csv_uploads(data_dir)
        for record_no, row in enumerate(rows[:5], 1)
    ]


def csv_type_inference(data_dir):
    report = []
    for file, header, rows in iter_valid_csv_uploads(data_dir):
        for index, name in enumerate(header):
            values = [row[index] for row in rows if index < len(row) and row[index]]
            compatible_types = (
                dtype
                for dtype in ("bigint", "double", "boolean")
                if values
                and all(value_of(value, dtype) is not None for value in values)
            )
            report.append(
                {
                    "file_path": file["file_path"],
                    "column_no": index + 1,
                    "column_name": name,
                    "inferred_type": next(compatible_types, "string"),
                    "filled_values": len(values),
                }
            )
    return report


def csv_header_drift(data_dir):
    files_by_header = defaultdict(list)
    for file, header, rows in iter_valid_csv_uploads(data_dir):
        files_by_header[tuple(header)].append((file["modified_at"], len(rows)))
    report = []
    for header, files in files_by_header.items():
        positions = [header.index(name) for name in REQUEST_TYPES if name in header]
        report.append(
            {
                "header": list(header),
                "missing_columns": [
                    name for name in REQUEST_TYPES if name not in header
                ],
                "extra_columns": [name for name in header if name not in REQUEST_TYPES],
                "reordered": positions != sorted(positions),
                "files": len(files),
                "records": sum(record_count for _, record_count in files),
                "first_seen": min(files)[0],
            }
        )
    return report


def upload_value_losses(data_dir):
    dropped_values = defaultdict(list)
    for path, content in get_accepted_uploads(data_dir).items():
        _, header, rows = parse(content)
        for index, value in (
            cell for row in rows for cell in enumerate(row) if cell[1]
        ):
            name = header[index]
            if name not in REQUEST_TYPES:
                dropped_values[name, "undeclared"].append((value, path))
            elif name in header[:index]:
                dropped_values[name, "repeated"].append((value, path))
            elif value_of(value, REQUEST_TYPES[name]) is None:
                dropped_values[name, "invalid"].append((value, path))
    return [
        {
            "column_name": name,
            "reason": reason,
            "lost_values": len(values),
            "files": len({path for _, path in values}),
            "example": min(values)[0],
            "example_file": min(values)[1],
        }
        for (name, reason), values in dropped_values.items()
    ]


def iter_first_notice_entries(data_dir):
    """Yield (timestamp, ID, bucket, path) for customer notices whose first entry has an S3 path."""
    for notice in table(data_dir, "customer_notices"):
        s3 = ((notice["records"] or [None])[0] or {}).get("s3") or {}
        bucket = (s3.get("bucket") or {}).get("name")
        key = (s3.get("object") or {}).get("key")
        if bucket is not None and key is not None:
            yield notice["notified_at"], notice["notice_id"], bucket, f"{bucket}/{key}"


def extract_first_columns(path, content):
    _, header, rows = parse(content, "shift_jis")
    for index, row in enumerate(rows):
        fields = pad_row(row, len(header[:3]))
        yield {
            "file_path": path,
            "row_index": index,
            "header": header[:3],
            "fields": fields,
        }


def customer_first_columns_job(data_dir):
    files = contents(data_dir, "customer_files")
    paths = {path for *_, path in iter_first_notice_entries(data_dir)}
    return [
        row for path in paths for row in extract_first_columns(path, files.get(path))
    ]


def customer_latest_snapshot(data_dir):
    files = contents(data_dir, "customer_files")
    for *_, path in sorted(iter_first_notice_entries(data_dir), reverse=True):
        if not parse(files.get(path), "shift_jis")[0]:
            return list(extract_first_columns(path, files[path]))
    return []


def stream_customer_snapshot(data_dir):
    files = contents(data_dir, "customer_files")
    entries = sorted(iter_first_notice_entries(data_dir))
    latest_paths = {
        b: path for *_, b, path in entries if not parse(files.get(path), "shift_jis")[0]
    }
    return [
        {"bucket": b, **row}
        for b, p in latest_paths.items()
        for row in extract_first_columns(p, files[p])
    ]


def customer_master_replace_job(data_dir):
    column_types = {
        old: "int" if new == "age" else "string"
        for old, new in CUSTOMER_COLUMN_NAMES.items()
    }
    return [
        {CUSTOMER_COLUMN_NAMES.get(name, name): value for name, value in row.items()}
        for file in contents(data_dir, "customer_files").items()
        for row in parse_typed_rows(*file, column_types, "shift_jis")
    ]


def stream_customer_upsert(data_dir):
    mtimes = {
        row["file_path"]: row["modified_at"]
        for row in table(data_dir, "customer_files")
    }
    records = customer_master_replace_job(data_dir)
    records = [{**row, "modified_at": mtimes[row["file_path"]]} for row in records]
    records.sort(
        key=lambda row: (row["modified_at"], row["file_path"], row["record_no"])
    )
    return list(
        {row["customer_id"]: row for row in records if row["customer_id"]}.values()
    )


def customer_history_job(data_dir):
    mtimes = {
        row["file_path"]: row["modified_at"]
        for row in table(data_dir, "customer_files")
    }
    states, versions = {}, defaultdict(list)
    for row in sorted(
        customer_master_replace_job(data_dir), key=lambda row: row["file_path"]
    ):
        if row["customer_id"]:
            state = {name: row[name] for name in CUSTOMER_COLUMN_NAMES.values()}
            states[row["customer_id"], mtimes[row["file_path"]]] = state
    for (customer_id, valid_from), state in sorted(states.items()):
        if not versions[customer_id] or versions[customer_id][-1][1] != state:
            versions[customer_id].append((valid_from, state))
    return [
        {
            **state,
            "version_no": version_no,
            "valid_from": valid_from,
            "valid_to": valid_to,
        }
        for history in versions.values()
        for version_no, ((valid_from, state), (valid_to, _)) in enumerate(
            zip(history, [*history[1:], (None, None)]), 1
        )
    ]


def sjis_transcode(data_dir):
    codecs = {"utf-8": "utf-8", "shift_jis": "shift_jis", "windows-31j": "cp932"}
    result = []
    for path, content in contents(data_dir, "customer_files").items():
        compatible_charsets = (
            name for name in codecs if parse(content, codecs[name])[0] != "undecodable"
        )
        charset = next(compatible_charsets, "unknown")
        cp932_pattern = rb"(?s)(?:[\x00-\x7f\xa1-\xdf]|[\x81-\x9f\xe0-\xfc].)*+"
        if charset == "windows-31j" and not re.fullmatch(cp932_pattern, content):
            charset = "unknown"
        text = content.decode(codecs[charset]) if charset in codecs else None
        result.append(
            {
                "file_path": path,
                "size_bytes": len(content),
                "charset": charset,
                "text": text,
            }
        )
    return result


def csv_file_validation(data_dir):
    report = []
    for path, content in contents(data_dir, "customer_files").items():
        error, header, rows = parse(content, "shift_jis")
        ages = [
            row["年齢"]
            for row in parse_typed_rows(path, content, {"年齢": "string"}, "shift_jis")
        ]
        counts = {
            "header_fields": len(header or ()),
            "records": len(rows),
            "short_records": sum(len(row) < len(header) for row in rows),
            "invalid_ages": sum(value_of(age, "int") is None for age in ages if age),
        }
        counts = dict.fromkeys(counts) if error else counts
        report.append({"file_path": path, "status": error or "sound", **counts})
    return report


def comment_csv_load(data_dir):
    files = contents(data_dir, "comment_files").items()
    return [row for file in files for row in parse_typed_rows(*file, POST_TYPES)]


def csv_record_reassembly(data_dir):
    return [
        {
            "file_path": path,
            "record_no": record_no,
            "first_line": record.first_line,
            "last_line": record.first_line + record.raw.count("\n"),
            "raw_record": record.raw,
            "closed": record.closed,
        }
        for path, text in contents(data_dir, "comment_files").items()
        for record_no, record in enumerate(split_records(text.removeprefix(BOM)))
    ]


def find_thread_root(parents, post_id):
    visited, current_id = set(), post_id
    while parents.get(current_id) is not None:
        if current_id in visited:
            return {"root_id": None, "depth": None, "root_found": False}
        visited.add(current_id)
        current_id = parents[current_id]
    return {
        "root_id": current_id,
        "depth": len(visited),
        "root_found": current_id in parents,
    }


def comment_thread_roots(data_dir):
    candidate_parents = defaultdict(set)
    for post in comment_csv_load(data_dir):
        candidate_parents[post["id"]].add(post["parent"])
    candidate_parents.pop(None, None)
    parents = {
        post_id: min(ids - {None}, default=None)
        for post_id, ids in candidate_parents.items()
    }
    return [
        {"id": post_id, "parent": parent_id, **find_thread_root(parents, post_id)}
        for post_id, parent_id in parents.items()
    ]


def csv_export_readback(data_dir):
    rows = table(data_dir, "documents")
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def validate_line(number, line):
    """Validate a transferred line and return (rejection reason, invalid column, parsed values)."""
    (record,) = split_records(line.removeprefix(BOM if number == 1 else "") or '""')
    if not record.closed:
        return "open_quote", None, None
    if len(record.fields) != len(REQUEST_TYPES):
        return "field_count", None, None
    values = {}
    for text, (name, dtype) in zip(record.fields, REQUEST_TYPES.items(), strict=True):
        values[name] = value_of(text, dtype)
        if text and values[name] is None:
            return "bad_value", name, None
    return None, None, values


def iter_transferred_lines(data_dir):
    """Yield (config, file, line number, text) for each non-empty line after `skip_rows`."""
    for config in table(data_dir, "transfer_configs"):
        for file in table(data_dir, "transfer_files"):
            if file["file_path"].startswith(config["source_prefix"]):
                for line_no, line in enumerate(lines_of(file["content"]), 1):
                    if line and line_no > (config["skip_rows"] or 0):
                        yield config, file, line_no, line


def bulk_transfer_job(data_dir):
    return [
        {
            "transfer_name": config["transfer_name"],
            "destination_table": config["destination_table"],
            "file_path": file["file_path"],
            "line_no": line_no,
            **values,
        }
        for config, file, line_no, line in iter_transferred_lines(data_dir)
        if (values := validate_line(line_no, line)[2])
    ]


def bulk_transfer_any_table_job(data_dir):
    customer_types = [
        "int" if name == "age" else "string" for name in CUSTOMER_COLUMN_NAMES.values()
    ]
    sources = [("posts", *file) for file in contents(data_dir, "comment_files").items()]
    for path, content in contents(data_dir, "customer_files").items():
        if parse(content, "shift_jis")[0] != "undecodable":
            sources.append(("customers", path, content.decode("shift_jis")))
    loaded_rows = []
    for table_name, path, text in sources:
        dtypes = POST_TYPES.values() if table_name == "posts" else customer_types
        for record_no, record in enumerate(
            split_records(text.removeprefix(BOM))[1:], 1
        ):
            values = list(map(value_of, record.fields, dtypes))
            if len(record.fields) == len(dtypes) and values.count(
                None
            ) == record.fields.count(""):
                fields = [
                    v if v is None or isinstance(v, str) else str(v).lower()
                    for v in values
                ]
                metadata = {
                    "destination_table": table_name,
                    "file_path": path,
                    "record_no": record_no,
                }
                loaded_rows += [{**metadata, "fields": fields}] * record.closed
    return loaded_rows


def bulk_transfer_rejects(data_dir):
    return [
        {
            "transfer_name": config["transfer_name"],
            "file_path": file["file_path"],
            "line_no": line_no,
            "reason": validation[0],
            "bad_column": validation[1],
            "line": line,
        }
        for config, file, line_no, line in iter_transferred_lines(data_dir)
        if (validation := validate_line(line_no, line))[0]
    ]


def bulk_transfer_skip_audit(data_dir):
    report = []
    for config in table(data_dir, "transfer_configs"):
        skip_rows = max(config["skip_rows"] or 0, 0)
        for path, text in contents(data_dir, "transfer_files").items():
            if not path.startswith(config["source_prefix"]):
                continue
            valid_indices = [
                i
                for i, line in enumerate(lines_of(text))
                if validate_line(i + 1, line)[2]
            ]
            leading_lines = min(valid_indices, default=None)
            if leading_lines is None or leading_lines == skip_rows:
                verdict = "fits" if valid_indices else "no_records"
            else:
                verdict = (
                    "drops_records" if leading_lines < skip_rows else "skips_too_few"
                )
            report.append(
                {
                    "transfer_name": config["transfer_name"],
                    "file_path": path,
                    "skip_rows": skip_rows,
                    "leading_lines": leading_lines,
                    "lost_records": sum(index < skip_rows for index in valid_indices),
                    "verdict": verdict,
                }
            )
    return report


def bulk_transfer_incremental(data_dir):
    def count_by_file(rows):
        return Counter((row["transfer_name"], row["file_path"]) for row in rows)

    loaded_counts = count_by_file(bulk_transfer_job(data_dir))
    rejected_counts = count_by_file(bulk_transfer_rejects(data_dir))
    report = []
    for config in table(data_dir, "transfer_configs"):
        for run_no in (1, 2, 3):
            run_files = [
                file
                for file in table(data_dir, "transfer_files")
                if file["file_path"].startswith(config["source_prefix"])
                and run_no == (1 if file["modified_at"] < CUTOFF else 2)
            ]
            keys = [(config["transfer_name"], file["file_path"]) for file in run_files]
            loaded = sum(loaded_counts[key] for key in keys)
            rejected = sum(rejected_counts[key] for key in keys)
            total_lines = sum(len(lines_of(file["content"])) for file in run_files)
            report.append(
                {
                    "transfer_name": config["transfer_name"],
                    "run_no": run_no,
                    "files": len(run_files),
                    "skipped_lines": total_lines - loaded - rejected,
                    "loaded_lines": loaded,
                    "rejected_lines": rejected,
                }
            )
    return report


def service_request_upsert(data_dir):
    versions = []
    for _, file, line_no, line in iter_transferred_lines(data_dir):
        values = validate_line(line_no, line)[2]
        if values and values["unique_key"]:
            updated_at = values["last_update_date"]
            path = file["file_path"]
            sort_key = (
                updated_at is not None,
                updated_at,
                file["modified_at"],
                path,
                line_no,
            )
            versions.append(
                (sort_key, {**values, "file_path": path, "line_no": line_no})
            )
    versions.sort(key=lambda version: version[0])
    return list({row["unique_key"]: row for _, row in versions}.values())
