import pytest

from skyledger.llm.license_templates import Template
from skyledger.llm.licenses import find_licenses
from tests.support import get_executed_plan, values


def test_scan_tokenizes_once_without_python_udf_or_shuffle(spark, data_root):
    plan = get_executed_plan(
        find_licenses(
            spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
        )
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        Template("x", "no brackets")
