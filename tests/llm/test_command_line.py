"""Round-trip tests for the CLI commands. The email address and secret are dummy values."""

from tenderfx.llm.__main__ import main
from tests.helpers import rows
from tests.llm.corpora import create_documents_df


def test_pseudonymize_restore_round_trip(spark, tmp_path):
    create_documents_df(spark, [(1, "Ask jo@example.com")]).write.parquet(
        f"{tmp_path}/plain"
    )
    (tmp_path / "secret").write_text("made up\n")
    secret_arg = f"--secret-file={tmp_path}/secret"
    main(["pseudonymize", f"{tmp_path}/plain", f"{tmp_path}/hidden", secret_arg])
    main(["restore", f"{tmp_path}/hidden", f"{tmp_path}/restored", secret_arg])

    assert "example" not in spark.read.parquet(f"{tmp_path}/hidden").first().text
    assert (
        spark.read.parquet(f"{tmp_path}/restored").first().text == "Ask jo@example.com"
    )


def test_warc_write_read_round_trip(spark, tmp_path):
    spark.sql("SELECT 1 AS page_id, 'u' AS url, '<p>' AS html").write.parquet(
        f"{tmp_path}/pages"
    )
    main(["write-warc", f"{tmp_path}/pages", f"{tmp_path}/archives"])
    main(["read-warc", f"{tmp_path}/archives", f"{tmp_path}/chunks"])
    assert rows(spark.read.parquet(f"{tmp_path}/chunks"), "data") == [(b"<p>",)]
