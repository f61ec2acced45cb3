"""Parse raw deliveries from producers: a JSON descriptor and `;`-delimited lines."""

from pyspark.sql import DataFrame

from regvault.functions.parsing import from_camel_case_json
from regvault.functions.sql import evaluate_once
from regvault.runtime.skew import repartition_if_small
from regvault.schemas import DESCRIPTOR_SCHEMA

LINE_FIELDS = ["unit_id", "value", "start", "stop", "extra"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with its five fields and `n_fields`. Empty and missing fields become null.

    Nothing is trimmed, unquoted or dropped, because malformed lines must reach validation as is.
    """
    return lines.selectExpr(
        "* EXCEPT (line)", "split(line, ';', -1) AS parts"
    ).selectExpr(
        "* EXCEPT (parts)",
        *(
            f"nullif(get(parts, {pos}), '') AS {name}"
            for pos, name in enumerate(LINE_FIELDS)
        ),
        "size(parts) AS n_fields",
    )


def parse_descriptors(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's `descriptor`, which becomes null unless it is a single JSON object.

    Adds the columns most rules use: `temporality`, `revision` (the reason for this version), the
    first `measure`, whether that measure is `coded`, and the `value_type` to parse values as.
    Values of a measure with a unit type are identifiers, regardless of its declared data type.
    The package key is dropped.
    """
    parsed = repartition_if_small(deliveries, "delivery_id").selectExpr(
        "delivery_id",
        "store",
        "dataset",
        "kind",
        evaluate_once(parsed=from_camel_case_json("descriptor", DESCRIPTOR_SCHEMA)),
    )
    measure = "get(parsed.measure_variables, 0)"
    return parsed.selectExpr(
        "* EXCEPT (parsed)",
        "parsed AS descriptor",
        "parsed.temporality_type AS temporality",
        "get(parsed.data_revision.description, 0).value AS revision",
        f"{measure} AS measure",
        f"{measure}.unit_type IS NULL AND {measure}.value_domain.code_list IS NOT NULL AS coded",
        f"""IF({measure}.unit_type IS NULL AND {measure}.data_type IN ('LONG', 'DOUBLE', 'DATE'),
            {measure}.data_type, 'STRING') AS value_type""",
    )
