"""Task code is pickled by value, so executors do not need this package installed. The test texts are synthetic."""

import pickle
import subprocess
import sys

from pyspark.serializers import CloudPickleSerializer

from tallymill.llm import merkle, spelling
from tests.llm.corpora import make_documents_df, generate_text

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["tallymill"] = None
list(map(pickle.loads, pickle.load(sys.stdin.buffer)))
"""


def test_task_closures_unpickle_without_package_installed(spark, monkeypatch):
    original_dumps = CloudPickleSerializer.dumps
    payloads = []
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda self, obj: payloads.append(original_dumps(self, obj)) or payloads[-1],
    )
    docs_df = make_documents_df(spark, [generate_text(1, 20)], source=["web"])
    merkle.build_manifest(docs_df, ["text"])
    spelling.find_one_edit_pairs(docs_df.selectExpr("text AS word", "1L AS n"))
    assert len(payloads) >= 3
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=pickle.dumps(payloads),
        check=True,
    )
