"""Table metadata stored alongside the data files."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import StructType

from nightload.sources.layouts import Layout
from nightload.sources.locations import Location

METADATA_DIR = "_table"
DEFINITION_FILE = f"{METADATA_DIR}/definition.json"
PLACEMENT_PATH = f"{METADATA_DIR}/placement"


@dataclass(frozen=True)
class Definition:
    """A table's schema and layout, stored so empty tables and partition columns keep their types."""

    schema: StructType
    layout: Layout

    @classmethod
    def read(cls, table_dir: Location) -> "Definition":
        metadata = (table_dir / DEFINITION_FILE).read_json()
        layout = Layout(**metadata["layout"])
        if layout.placement:
            layout = replace(layout, placement=(table_dir / PLACEMENT_PATH).path)
        return cls(StructType.fromJson(metadata["schema"]), layout)

    def write(self, table_dir: Location) -> None:
        """Write the definition if new or changed, copying any placement table to ``table_dir``."""
        layout = self.layout
        file = table_dir / DEFINITION_FILE
        if file.exists() and self.read(table_dir) == replace(
            self, schema=self.schema.toNullable()
        ):
            return
        if layout.placement not in ("", (table_dir / PLACEMENT_PATH).path):
            placement_df = layout.placed_services(table_dir.spark)
            placement_df.write.parquet(
                (table_dir / PLACEMENT_PATH).path, mode="overwrite"
            )
        layout_config = asdict(layout) | {
            "placement": layout.placement and PLACEMENT_PATH
        }
        file.replace_json(
            {"schema": self.schema.toNullable().jsonValue(), "layout": layout_config}
        )
