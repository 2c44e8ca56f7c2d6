from doublebill.llm import jobs
from doublebill.llm.buffers import BUFFER_CONF
from doublebill.llm.chat import format_chats
from doublebill.llm.main_text import extract_main_text
from tests.support import data_folder


def test_buffer_conf_is_set_only_by_jobs_and_only_when_unset(spark):
    ((key, buffer_size),), data_dir = BUFFER_CONF.items(), data_folder("sf0.001")
    spark.conf.unset(key)
    format_chats(jobs.read_corpus_table(spark, data_dir, "conversations"))
    extract_main_text(jobs.read_corpus_table(spark, data_dir, "pages"))
    assert spark.conf.get(key, None) is None

    spark.conf.set(key, "9m")
    jobs.html_extraction(spark, data_dir)
    assert spark.conf.get(key) == "9m"
    spark.conf.unset(key)
    jobs.html_extraction(spark, data_dir)
    assert spark.conf.get(key) == buffer_size
