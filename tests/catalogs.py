"""Small test catalogs. All titles, names and malformed lines are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from showlens.sources.schemas import DUMP_SCHEMAS, SCHEMAS

Tables = dict[str, list[tuple]]

FEED_START = datetime(2025, 1, 31, 20, tzinfo=timezone.utc)


def make_title(tconst, year=2004, name="A Show", title_type="tvSeries", genres="Drama"):
    return (tconst, title_type, name, name, 0, year, None, 45, genres)


def make_person(nconst, name, known_for=None):
    return (nconst, name, None, None, "writer", known_for)


def make_reading(update_id, tconst, rating, votes, minute, delay=0):
    """Build a reading observed at ``minute`` of the feed and received ``delay`` minutes later."""
    observed_at = FEED_START + timedelta(minutes=minute)
    return (
        update_id,
        tconst,
        rating,
        votes,
        observed_at,
        observed_at + timedelta(minutes=delay),
    )


def tsv_line(row) -> str:
    return "\t".join("\\N" if value is None else str(value) for value in row)


def make_delivery(
    dataset: str, *raw_lines: str, file_name="part-0", first_id=1
) -> list[tuple]:
    """Build the ``dump_lines`` rows for a single file with a valid header."""
    lines = [tsv_line(DUMP_SCHEMAS[dataset].names), *raw_lines]
    return [
        (first_id + i, dataset, file_name, i + 1, line) for i, line in enumerate(lines)
    ]


def append_parquet_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    # Write, then rename atomically, so that a running stream never sees a partial file.
    pq.write_table(table, table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write a catalog as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_dumps(data_dir: Path, tables: Tables) -> str:
    """Write each of the five dumps as one gzipped TSV, independently of the code under test."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in DUMP_SCHEMAS.items():
        text = "".join(f"{tsv_line(row)}\n" for row in [schema.names, *tables[name]])
        (data_dir / f"{name.replace('_', '.')}.tsv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    return str(data_dir)


def make_simple_series(series_id: str = "tt1") -> Tables:
    """Build two seasons of three episodes with linearly increasing ratings (8.0 to 9.0) and votes.

    Ben directs the fourth and fifth episodes, and Ada directs the rest. Cy writes them all.
    """
    ids = [f"{series_id}0{number}" for number in range(1, 7)]
    directors = ["nm1", "nm1", "nm1", "nm2", "nm2", "nm1"]
    return {
        "series_requests": [(series_id, 2004)],
        "title_basics": [make_title(series_id)],
        "title_episode": [
            (id_, series_id, i // 3 + 1, i % 3 + 1) for i, id_ in enumerate(ids)
        ],
        "title_ratings": [
            (id_, (80 + 2 * i) / 10, 5000 + 100 * i) for i, id_ in enumerate(ids)
        ],
        "title_crew": [(id_, director, "nm3") for id_, director in zip(ids, directors)],
        "name_basics": [
            make_person("nm1", "Ada"),
            make_person("nm2", "Ben"),
            make_person("nm3", "Cy"),
        ],
    }


def make_edge_case_tables(seed: int = 7) -> Tables:
    """Build a random catalog with many nulls, duplicates, ties, invalid values and orphaned IDs."""
    rng = random.Random(seed)
    pick = rng.choice
    series = [f"tt{number}" for number in range(1, 15)]
    episodes = [f"tt{number}" for number in range(800, 1200)]
    people = [f"nm{number}" for number in range(1, 41)]
    names = [
        None,
        "Ana",
        "ana",
        "Ana ",
        "\u00c5sa",
        "A\u030asa",
        '"Bo',
        "\uff21",
        "\U0001f600",
    ]
    genres = [None, "Drama", "Drama,Crime", "Crime,Crime", "drama,, Drama", ","]
    ratings = [None, -1.0, 0.0, 1.0, 10.0, 10.1] + [
        tenth / 10 for tenth in range(70, 96)
    ] * 2
    votes = [None, -1, 0, 5, 999, 1000, 1000, 4000, 20_000, 3_000_000_000]

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 10), len(rows) + len(rows) // 10
        )

    def make_crew_list(series_id):
        crew_pool = people[int(series_id[2:]) // 2 * 4 :][:6]
        crew_ids = rng.choices(
            crew_pool * 12 + ["", f" {crew_pool[0]}"], k=pick([0, 1, 1, 2, 3, 5])
        )
        return ",".join(crew_ids) if crew_ids else None

    parents = {id_: pick(series[:1] * 6 + series[:12]) for id_ in episodes}
    parents[episodes[0]] = series[12]
    constant_rating_ids = {
        id_ for id_, parent in parents.items() if parent == series[1]
    }
    tables = {
        "title_basics": [
            make_title(
                id_,
                pick([None, 1999, 2004, 2004]),
                pick(names),
                pick([None, "x"]),
                pick(genres),
            )
            for id_ in series[:10] + series[12:] + episodes[20:]
        ],
        "title_episode": with_duplicates(
            [
                (
                    id_,
                    parent,
                    pick([None, 0, 1, 1, 2, 2020]),
                    pick([None, *range(8), 15, 16, 40]),
                )
                for id_, parent in parents.items()
            ]
        ),
        "title_ratings": with_duplicates(
            [
                (id_, 8.5 if id_ in constant_rating_ids else pick(ratings), pick(votes))
                for id_ in [*series[3:], *episodes[:340], "tt0"]
            ]
        ),
        "title_crew": with_duplicates(
            [
                (id_, make_crew_list(parents[id_]), make_crew_list(parents[id_]))
                for id_ in episodes[10:]
            ]
            + [("tt0", "nm99", None), (series[0], "nm1,nm40", "")]
        ),
        "name_basics": [
            make_person(
                id_, pick(names), pick([None, "tt1,tt5555,tt5555", ",tt0, tt1"])
            )
            for id_ in people[1:]
        ],
        "series_requests": [(id_, 2004) for id_ in [*series, "tt404"]],
        "rating_updates": with_duplicates(
            [
                make_reading(
                    update_id,
                    pick(episodes[:1] * 20 + episodes[::10] + ["tt1", "tt404"]),
                    pick(ratings),
                    pick(votes),
                    pick([0, 0, 0, 9, 65]) * 1440 + rng.randrange(0, 600, 15),
                    pick([0, 1, 60, 61, 20_000]),
                )
                for update_id in rng.sample(range(600), 600)
            ]
        ),
    }
    tables["dump_lines"] = _make_edge_case_delivery(rng, tables)
    return tables


def _make_edge_case_delivery(rng: random.Random, tables: Tables) -> list[tuple]:
    edge_values = [
        "",
        "\\N",
        "-0",
        "+1",
        " 1",
        "1.",
        "1.50",
        "1e3",
        "\u0661",
        "7\u2028",
        "9" * 19,
    ]
    files = [
        ("title_ratings", "only-header", ["TCONST\taverageRating\tnumVotes"]),
        (
            "title_ratings",
            "wider",
            ["tconst\taverageRating\tnumVotes\tx", "tt1\t8\t9\t\\N"],
        ),
        ("title_akas", "unknown-dataset", ["titleId\tordering", "tt1\t1"]),
    ]
    for dataset, schema in DUMP_SCHEMAS.items():
        header = tsv_line(schema.names)
        rows = tables[dataset]
        files.append((dataset, f"{dataset}-clean", [header, *map(tsv_line, rows[:8])]))
        dirty_lines = [header, "", "tt1", header]
        for row in rng.choices(rows[:25], k=60):
            fields = [rng.choice([row[0], row[0], f"{row[0]}9"]), *rng.choice(rows)[1:]]
            if rng.random() < 0.5:
                fields[rng.randrange(len(fields))] = rng.choice(edge_values + ["a\tb"])
            dirty_lines.append(tsv_line(fields))
        files.append((dataset, f"{dataset}-dirty", dirty_lines))
    lines = [
        (dataset, file_name, line_no, line)
        for dataset, file_name, file_lines in files
        for line_no, line in enumerate(file_lines, 1)
    ]
    lines.append(("title_crew", "no-header", 2, "tt801\t\\N\tnm1"))
    return [(line_id, *line) for line_id, line in enumerate(lines)]
