"""Schemas for events and the two warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with nullable fields appended."""
    return StructType([*schema, *record(**fields)])


# Event schema as published by the archive. Ids exceed the 32-bit integer range.
ACTOR = record(
    avatar_url=TEXT,
    display_login=TEXT,
    gravatar_id=TEXT,
    id=INTEGER,
    login=TEXT,
    url=TEXT,
)
ORG = record(avatar_url=TEXT, gravatar_id=TEXT, id=INTEGER, login=TEXT, url=TEXT)
REPO = record(id=INTEGER, name=TEXT, url=TEXT)
PAYLOAD = MapType(TEXT, TEXT)
EVENT = record(
    id=TEXT,
    type=TEXT,
    actor=ACTOR,
    repo=REPO,
    org=ORG,
    payload=PAYLOAD,
    public=BOOLEAN,
    created_at=TIMESTAMP,
)

# Warehouse table schemas. Downstream consumers depend on the column order.
GENERAL_ACTIVITY = record(
    created_at=TIMESTAMP,
    event_type=TEXT,
    user=ACTOR,
    repo=REPO,
    day=TEXT,
    hour=INTEGER,
    weekday=TEXT,
)
ACTIVE_USERS = record(
    day=DATE, user_id=INTEGER, username=TEXT, avatar_url=TEXT, event_type=TEXT
).add("count", INTEGER, nullable=False)
