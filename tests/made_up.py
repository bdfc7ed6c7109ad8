"""Test data builders. All ids, names and files are synthetic, and many are deliberately malformed."""

import csv
import hashlib
import io
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterlake.schema import ARCHIVE_SCHEMA, HEADER_ALIASES
from rosterlake.sources.tables import TABLE_SCHEMAS, table_path

NORTH, SOUTH = "CENTRO NORTE", "POSTA ÑIRE (SUR)"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bronze_row(**overrides) -> dict:
    """Return a valid Bronze row with ``overrides`` applied."""
    return {
        "run": "1001",
        "dv": "4",
        "fecha_nacimiento": "05/03/1990",
        "fecha_corte": "30/09/2024",
        "nombre_centro": NORTH,
        "cod_centro": "101",
        "aceptado_rechazado": "ACEPTADO",
        "genero": "F",
        "tramo": "A",
        "anio": 2024,
        "mes": 9,
        "source_file": "a.txt",
        **overrides,
    }


def bronze(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, ARCHIVE_SCHEMA, rows)


def check_digit(id_body: str) -> str:
    weighted_sum = sum(
        int(digit) * (2 + i % 6) for i, digit in enumerate(reversed(id_body))
    )
    return {11: "0", 10: "K"}.get(11 - weighted_sum % 11, str(11 - weighted_sum % 11))


def write_files(root: Path, files: Mapping[str, str], encoding: str = "utf-8") -> None:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode(encoding))


def write_tables(output_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all roster tables as Parquet, leaving those not in ``tables`` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


_CENTRES = [NORTH, SOUTH, 'SALA "A", 2', "STRASSE 1", "AB", "TAB\tCENTRO"]
_PERIODS = [
    (2022, 9),
    (2023, 8),
    (2023, 9),
    (2023, 10),
    (2023, 12),
    (2024, 1),
    (2024, 2),
]
_PERIODS += [(2024, 3), (2024, 9), (2024, 10), (2026, 9), (2024, 0), (2409, 20)]
_DIRTY_VALUES = {
    "run": [
        None,
        "",
        " ",
        NO_BREAK,
        "\t",
        "s/i",
        "k",
        "1K2",
        "007",
        "9" * 30,
        "99.999.999",
    ],
    "dv": [None, "", "k", " 7", "12"],
    "fecha_nacimiento": [
        None,
        " ",
        "31/02/1990",
        "29/2/2000",
        "1/1/0001",
        "1/1/0000",
        "5/3/90",
    ]
    + [
        "10/10/1582",
        "9999-12-31",
        "1990-03-05 00:00:00",
        "5/3-1990",
        "5/3/1990\n",
        "٥/٣/١٩٩٠",
    ],
    "fecha_corte": [
        None,
        "",
        "28-2-2023",
        f"{NO_BREAK}2024-2-29 ",
        "20240930",
        "1/13/2024",
    ],
    "nombre_centro": [
        None,
        "",
        "centro  norte",
        " straße 1",
        "POSTA NIRE (SUR)",
        "A",
        "OTRO",
    ]
    + [
        "POSTA N\N{COMBINING TILDE}IRE (SUR)",
        "CENTRO NORTE\N{EM SPACE}",
        "CENTRO NORTE🏥",
        "～",
    ],
    "cod_centro": [None, "", "0101", "900", "a\r\nb", "x\ry", 'q"\\', "#1", "NA"],
    "aceptado_rechazado": [None, "rechazado", "RECHAZADO", "Rechazado ", "pendiente"],
    "genero": [None, "", "mujer", "Hombre", "FEMENINO", "x"],
    "tramo": [None, "", "x", "d"],
}


def _make_dirty_roster(rng: random.Random) -> list[dict]:
    rows = []
    for person in range(70):
        id_body = str(120_000 + person * 3)
        centre = rng.randrange(len(_CENTRES))
        for year, month in rng.sample(_PERIODS, rng.randint(1, len(_PERIODS))):
            centre = rng.randrange(len(_CENTRES)) if rng.random() < 0.15 else centre
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                clean_row = make_bronze_row(
                    run=id_body,
                    dv="1" if person % 2 else check_digit(id_body),
                    fecha_nacimiento=f"{1 + person % 2}/{9 + person % 2}/{1940 + person % 5 * 21}",
                    fecha_corte=f"{year}-{month}-28",
                    nombre_centro=_CENTRES[centre],
                    cod_centro=str(101 + centre),
                    genero="FM"[person % 2],
                    tramo="ABCD"[person % 4],
                )
                file_name = rng.choice(
                    ["a.txt", "a.txt", "a.txt.txt", "B.txt", "ñ 1+%.txt"]
                )
                row = {"anio": year, "mes": month, "source_file": file_name}
                for field, headers in HEADER_ALIASES.items():
                    row[rng.choice(headers).lower()] = clean_row[field]
                    if rng.random() < 0.1:
                        row[rng.choice(headers).lower()] = rng.choice(
                            _DIRTY_VALUES[field]
                        )
                rows.append(row)
    concat_collision_rows = [
        make_bronze_row(run="123", dv=""),
        make_bronze_row(run="12", dv="3"),
        make_bronze_row(run="5", fecha_nacimiento=None, fecha_corte="1/1/2020"),
        make_bronze_row(run="5", fecha_nacimiento="1/1/2020", fecha_corte=None),
        make_bronze_row(run="6"),
        make_bronze_row(
            run="6", nombre_centro=f"{NORTH}1", cod_centro="01", source_file="late.txt"
        ),
        make_bronze_row(run="7", anio=2021),
        make_bronze_row(
            run="7",
            anio=2021,
            nombre_centro="CENTRO",
            cod_centro="101",
            source_file="z.txt",
        ),
    ]
    rejected_rows = [
        make_bronze_row(run=" ", anio=2020, mes=5),
        make_bronze_row(anio=2020, nombre_centro="OTRO"),
    ]
    return [*rows, *concat_collision_rows, *rejected_rows, *[make_bronze_row()] * 40]


def _to_csv_text(rows: list[dict], headers: list[str], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(headers)
    for row in rows:
        values = (str(row.get(header.lower()) or "") for header in headers)
        writer.writerow([value.replace("\n", "") for value in values])
    return buffer.getvalue()


def _make_dirty_files(rng: random.Random, roster: list[dict]) -> dict[str, str]:
    headers = [header for aliases in HEADER_ALIASES.values() for header in aliases]
    september_rows = [row for row in roster if (row["anio"], row["mes"]) == (2024, 9)]
    valid_csv = f"RUN,NOMBRE_CENTRO\n8,{NORTH}\n"
    return {
        "092024/a.txt": valid_csv,
        "2024-09/a.txt": BOM
        + _to_csv_text(september_rows[::2], headers[::-1], lineterminator="\r\n"),
        "x/2024-09/a.txt": "RUN,DV\n1\n",
        "092024/zz [1] {2} *?.txt": _to_csv_text(
            september_rows[::3], headers, quoting=csv.QUOTE_ALL
        ),
        "112024/ñ 1+%20.txt": _to_csv_text(
            rng.sample(roster, 60), [*headers, "Tramo", "", "anio"]
        ),
        "072023/late.txt": _to_csv_text(rng.sample(roster, 40), headers),
        "092020/a.txt": "RUN,DV\n",
        "102024/a.txt": 'RUN,DV\n1,"2\n3,4\n5,6,7\n',
        "102024/B.txt": f"{BOM}\r\n\n{valid_csv}\nRUN,NOMBRE_CENTRO\nRUN,NOMBRE_CENTRO\r\n",
        "102024/nulls.txt": f'RUN,RUT,NOMBRE_CENTRO\nNA,9,{NORTH}\n"NA","",na\n ,9,""""\n,,\n',
        "102024/one column.txt": 'RUN\n \n""\n"a,b"\n',
        "102024/long.txt": "RUN,OBSERVACION\n1," + '"' + 'x"",' * 20_000 + '"\n',
        "102024/twice.txt": 'RUN,"RUN"\n1,2\n',
        "102024/stray.txt": 'RUN,DV\n\n1,2\n1"1,2\n"1"x,2\n "1",2\n',
        "102024/bad header.txt": '"RUN,DV\n1,2\n',
        "102024/semicolons.txt": "RUN;DV\n1;2\n",
        "102024/blank.txt": "\n\r\n",
        "102024/empty.txt": "",
        "102024/_hidden.txt": valid_csv,
        "102024/.hidden.txt": valid_csv,
        "102024/other.TXT": valid_csv,
        "_old/.kept/012024/c.txt": valid_csv,
        "012024/extra/c.txt": valid_csv,
        "anio=1/202409/c.txt": valid_csv,
        "c.txt": valid_csv,
    }


def write_dirty_tables(output_dir: Path) -> str:
    """Write small tables covering every data quality issue the jobs are expected to handle."""
    rng = random.Random(7)
    roster = _make_dirty_roster(rng)
    files = _make_dirty_files(rng, roster)
    base_time = datetime(2024, 12, 1, 12)
    listing = [
        (path, len(text.encode()), base_time, hashlib.md5(text.encode()).hexdigest())
        for path, text in files.items()
    ]
    seen_files = [
        listing[0],
        (*listing[1][:3], "rewritten"),
        (*listing[4][:2], base_time - timedelta(days=1), listing[4][3]),
        ("082023/a.txt", 1, base_time, "removed"),
    ]
    start_times = [
        datetime(2023, 11, 30, 23),
        datetime(2023, 10, 31, 23),
        datetime(2024, 10, 31, 23),
    ]
    log_rows = [
        (
            rng.choice(["a.txt", "B.txt", "ñ 1+%.txt", ' odd, "name"\n.txt', ""]),
            rng.choice(
                ["{:04d}-{:02d}".format(*rng.choice(_PERIODS))] * 9 + ["2023-9", ""]
            ),
            rng.choice([None, 0, 1, 7, 12]),
            "OK",
            rng.choice(start_times)
            + timedelta(
                minutes=30 * rng.randrange(9), microseconds=rng.choice([0, 0, 0, 1])
            ),
        )
        for _ in range(60)
    ]
    ids = sorted(
        {
            f"{row['run']}{row['dv']}"
            for row in roster
            if row.get("run") and row.get("dv")
        }
    )
    reviews = [
        (
            review_id,
            *rng.choices(ids, k=2),
            base_time + timedelta(days=review_id % 12),
            same_person,
        )
        for review_id, same_person in enumerate([True, False, None] * 15)
    ]
    allowed_centres = [(name, None) for name in _CENTRES[:3]] + [
        (NORTH, date(2024, 1, 1))
    ]
    allowed_centres += [(name, date(2024, 1, 1)) for name in (*_CENTRES[3:], "UNUSED")]
    return write_tables(
        output_dir,
        bronze_roster=roster,
        inbox_files=[(file_id, *entry) for file_id, entry in enumerate(listing)],
        inbox_lines=[
            (file_id, line_no, line)
            for file_id, text in enumerate(files.values())
            for line_no, line in enumerate(text.split("\n")[:-1], 1)
        ],
        seen_files=seen_files,
        ingest_log=[
            *log_rows,
            *log_rows[:5],
            ("a.txt", "2024-09", 3, "OK", datetime(2024, 10, 1)),
        ],
        allowed_centres=allowed_centres,
        id_reviews=reviews,
    )
