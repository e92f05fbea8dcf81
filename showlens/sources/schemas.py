"""Explicit schemas for the input tables, which avoid a schema inference pass over each input."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Schemas of the five dumps, with columns in file order. The first column is the primary key.
DUMP_SCHEMAS = {
    "title_basics": _schema(
        tconst=_TEXT,
        titletype=_TEXT,
        primarytitle=_TEXT,
        originaltitle=_TEXT,
        isadult=_WHOLE,
        startyear=_WHOLE,
        endyear=_WHOLE,
        runtimeminutes=_WHOLE,
        genres=_TEXT,
    ),
    "title_episode": _schema(
        tconst=_TEXT, parenttconst=_TEXT, seasonnumber=_WHOLE, episodenumber=_WHOLE
    ),
    "title_ratings": _schema(tconst=_TEXT, averagerating=_REAL, numvotes=_WHOLE),
    "title_crew": _schema(tconst=_TEXT, directors=_TEXT, writers=_TEXT),
    "name_basics": _schema(
        nconst=_TEXT,
        primaryname=_TEXT,
        birthyear=_WHOLE,
        deathyear=_WHOLE,
        primaryprofession=_TEXT,
        knownfortitles=_TEXT,
    ),
}

SCHEMAS = {
    **DUMP_SCHEMAS,
    "series_requests": _schema(tconst=_TEXT, startyear=_WHOLE),
    "rating_updates": _schema(
        update_id=_WHOLE,
        tconst=_TEXT,
        averagerating=_REAL,
        numvotes=_WHOLE,
        observed_at=_TIME,
        received_at=_TIME,
    ),
    "dump_lines": _schema(
        line_id=_WHOLE, dataset=_TEXT, file_name=_TEXT, line_no=_WHOLE, raw_line=_TEXT
    ),
}
