import re
from pathlib import Path

from modelframe.workflow import FittedWorkflow


def test_first_readme_example_runs(spark, tables, tmp_path):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    example = re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1]
    exec(example, {"spark": spark, "data": tables.folder, "output": tmp_path})
    assert (
        FittedWorkflow.load(str(tmp_path / "price_model")).preprocessor.outcome
        == "sale_price"
    )
