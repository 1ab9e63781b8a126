"""Table definitions for a Q&A site, including its dump layouts and update feed schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from askhouse.definitions import ForeignKey, TableDefinition, XmlField, XmlLayout

# Values of posts.post_type_id.
QUESTION = 1
ANSWER = 2

_INTEGER = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas and constraints of the three published tables.
POSTS = TableDefinition(
    "posts",
    _build_schema(
        id=_INTEGER,
        post_type_id=_INTEGER,
        accepted_answer_id=_INTEGER,
        creation_date=_TIME,
        score=_INTEGER,
        view_count=_INTEGER,
        body=_TEXT,
        owner_user_id=_INTEGER,
        last_editor_user_id=_INTEGER,
        last_edit_date=_TIME,
        last_activity_date=_TIME,
        title=_TEXT,
        tags=_TEXT,
        answer_count=_INTEGER,
        comment_count=_INTEGER,
        favorite_count=_INTEGER,
        content_license=_TEXT,
        parent_id=_INTEGER,
        closed_date=_TIME,
        community_owned_date=_TIME,
        last_editor_display_name=_TEXT,
        owner_display_name=_TEXT,
    ),
    primary_key=("id",),
    not_null=(
        "post_type_id",
        "score",
        "body",
        "last_activity_date",
        "comment_count",
        "content_license",
    ),
    foreign_keys=(
        ForeignKey("accepted_answer_id", "posts"),
        ForeignKey("parent_id", "posts"),
    ),
)
TAGS = TableDefinition(
    "tags",
    _build_schema(
        id=_INTEGER,
        tag_name=_TEXT,
        tag_count=_INTEGER,
        excerpt_post_id=_INTEGER,
        wiki_post_id=_INTEGER,
    ),
    primary_key=("id",),
    not_null=("tag_name", "tag_count"),
    unique=(("tag_name",),),
    foreign_keys=(
        ForeignKey("excerpt_post_id", "posts"),
        ForeignKey("wiki_post_id", "posts"),
    ),
)
POSTS_TAGS = TableDefinition(
    "posts_tags",
    _build_schema(post_id=_INTEGER, tag_id=_INTEGER, tag_name=_TEXT),
    not_null=("post_id", "tag_id", "tag_name"),
    unique=(("post_id", "tag_id"),),
    foreign_keys=(ForeignKey("post_id", "posts"), ForeignKey("tag_id", "tags")),
)
SITE_TABLES = (POSTS, TAGS, POSTS_TAGS)

# Each feed row contains these metadata columns followed by the full record.
_FEED_HEADER = _build_schema(
    update_id=_INTEGER, arrived_at=_TIME, is_deleted=BooleanType()
)
POST_UPDATES = TableDefinition(
    "post_updates", StructType([*_FEED_HEADER, *POSTS.schema])
)
TAG_UPDATES = TableDefinition("tag_updates", StructType([*_FEED_HEADER, *TAGS.schema]))

# Raw XML archives: one row per line, or one row per file for exports.
_LINES = _build_schema(file_id=_INTEGER, line_no=_INTEGER, line_text=_TEXT)
POSTS_ARCHIVE = TableDefinition("posts_xml", _LINES)
TAGS_ARCHIVE = TableDefinition("tags_xml", _LINES)
DELIVERIES_ARCHIVE = TableDefinition(
    "daily_xml", StructType([*_LINES]).add("arrived_at", _TIME)
)
EXPORTS_ARCHIVE = TableDefinition(
    "export_files", _build_schema(file_id=_INTEGER, xml_text=_TEXT)
)


def attribute_name(column: str) -> str:
    """Return a column's PascalCase XML attribute name; ``tag_count`` maps to ``Count``."""
    return "Count" if column == "tag_count" else column.title().replace("_", "")


def with_dump_names(df: DataFrame) -> DataFrame:
    """Rename columns to their dump attribute names, for SQL written against those names."""
    return df.toDF(*map(attribute_name, df.columns))


def _dump_layout(table: TableDefinition) -> XmlLayout:
    fields = tuple(
        XmlField(field.name, field.dataType.simpleString(), attribute_name(field.name))
        for field in table.schema
    )
    return XmlLayout(fields, row_tag="row", root_tags=("posts", "tags"))


POSTS_XML = _dump_layout(POSTS)
TAGS_XML = _dump_layout(TAGS)
