"""Range partitioning of a table's key into ranges with roughly equal row counts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

SAMPLED_KEYS_PER_RANGE = 100


@dataclass(frozen=True)
class KeyRanges:
    """Numbered ranges covering the whole key space, nulls first. Range 0 precedes all ``starts``.

    Range IDs are stable across splits, so splitting one range never moves another range's files.

    Attributes:
        key_type: The struct type used to compare keys. It stays valid when a column is widened.
        starts: The ID and JSON-encoded inclusive lower bound of each later range, in key order.
    """

    key_type: str = ""
    starts: tuple[tuple[int, str], ...] = ()

    def __post_init__(self):
        object.__setattr__(self, "starts", tuple(map(tuple, self.starts)))

    @classmethod
    def whole(cls, schema: StructType, key_columns: Sequence[str]) -> "KeyRanges":
        """Create a single range covering all keys."""
        fields = (
            f"part{i}: {_get_comparison_type(schema[name].dataType)}"
            for i, name in enumerate(key_columns)
        )
        return cls(f"STRUCT<{', '.join(fields)}>")

    @property
    def numbers(self) -> list[int]:
        return [0, *(range_id for range_id, _ in self.starts)]

    def number_sql(self, key_columns: Sequence[str]) -> str:
        """Return a SQL expression that finds a row's range ID by binary search."""
        if not self.starts:
            return "0"
        bounds_json = f"[{','.join(start for _, start in self.starts)}]"
        # Use a hex literal so that key values need no SQL escaping.
        bounds_sql = f"from_json(string(X'{bounds_json.encode().hex()}'), 'ARRAY<{self.key_type}>')"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.starts).bit_length()))
        )
        index_sql = f"""aggregate(array({steps}), 0, (_passed, _step) ->
            _passed + if(get({bounds_sql}, _passed + _step - 1) <= {self._key_sql(key_columns)}, _step, 0))"""
        return f"array({', '.join(map(str, self.numbers))})[{index_sql}]"

    def split(
        self,
        range_id: int,
        rows: DataFrame,
        key_columns: Sequence[str],
        num_splits: int,
    ) -> "KeyRanges":
        """Split one range at the sampled quantiles of its keys. Equal keys stay in one range."""
        keys_df = rows.selectExpr(f"{self._key_sql(key_columns)} AS key")
        sample_df = keys_df.orderBy(F.rand(0)).limit(
            num_splits * SAMPLED_KEYS_PER_RANGE
        )
        sorted_keys_sql = (
            "transform(sort_array(collect_list(key)), key -> to_json(key))"
        )
        (sampled_keys,) = sample_df.selectExpr(sorted_keys_sql).first()
        quantiles = (
            sampled_keys[len(sampled_keys) * i // num_splits]
            for i in range(num_splits)
            if sampled_keys
        )
        new_starts = enumerate(
            list(dict.fromkeys(quantiles))[1:], start=max(self.numbers) + 1
        )
        index = self.numbers.index(range_id)
        return replace(
            self, starts=(*self.starts[:index], *new_starts, *self.starts[index:])
        )

    def _key_sql(self, key_columns: Sequence[str]) -> str:
        return f"CAST(struct({', '.join(f'`{name}`' for name in key_columns)}) AS {self.key_type})"


def _get_comparison_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return (
        "double" if isinstance(data_type, FractionalType) else data_type.simpleString()
    )
