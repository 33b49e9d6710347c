"""Each query with a stated SQL result, compared with DuckDB over the same tables.

Run on the smallest scale and on the folder with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from compare import compare, duck
from mailsieve.plans import documents as D
from mailsieve.plans import features as FE
from mailsieve.plans import mailstore as MS
from mailsieve.streaming import jobs as ST

CASES = {
    "remove_numbers": (D.remove_numbers, D.REMOVE_NUMBERS_SQL),
    "remove_punctuation": (D.remove_punctuation, D.REMOVE_PUNCTUATION_SQL),
    "normalize_whitespace": (D.normalize_whitespace, D.NORMALIZE_WHITESPACE_SQL),
    "html_to_text": (D.html_to_text, D.HTML_TO_TEXT_SQL),
    "html_to_text_glued": (D.html_to_text_glued, D.HTML_TO_TEXT_GLUED_SQL),
    "preprocess_nb_score": (D.preprocess_nb_score, D.PREPROCESS_NB_SCORE_SQL),
    "stopword_table": (D.stopword_table, D.STOPWORD_TABLE_SQL),
    "lang_name": (D.lang_name, D.LANG_NAME_SQL),
    "detect_language": (D.detect_language, D.DETECT_LANGUAGE_SQL),
    "remove_stopwords": (D.remove_stopwords, D.REMOVE_STOPWORDS_SQL),
    "language_vote_accuracy": (D.language_vote_accuracy, D.LANGUAGE_VOTE_ACCURACY_SQL),
    "vocab": (D.vocab, D.VOCAB_SQL),
    "word_counts": (D.word_counts, D.WORD_COUNTS_SQL),
    "class_stats": (D.class_stats, D.CLASS_STATS_SQL),
    "nb_priors": (D.nb_priors, D.NB_PRIORS_SQL),
    "nb_word_probs": (D.nb_word_probs, D.NB_WORD_PROBS_SQL),
    "nb_scores": (D.nb_scores, D.NB_SCORES_SQL),
    "nb_predict": (D.nb_predict, D.NB_PREDICT_SQL),
    "confusion_matrix": (D.confusion_matrix, D.CONFUSION_MATRIX_SQL),
    "accuracy": (D.accuracy, D.ACCURACY_SQL),
    "scan_labelled_tree": (MS.scan_labelled_tree, MS.SCAN_LABELLED_TREE_SQL),
    "scan_flat_folders": (MS.scan_flat_folders, MS.SCAN_FLAT_FOLDERS_SQL),
    "scan_inbox": (MS.scan_inbox, MS.SCAN_INBOX_SQL),
    "verdict_name_collisions": (MS.verdict_name_collisions, MS.VERDICT_NAME_COLLISIONS_SQL),
    "nb_model_check": (MS.nb_model_check, MS.NB_MODEL_CHECK_SQL),
    "top_indicative_words": (MS.top_indicative_words, MS.TOP_INDICATIVE_WORDS_SQL),
    "parse_verdict_lines": (MS.parse_verdict_lines, MS.PARSE_VERDICT_LINES_SQL),
    "compare_verdict_files": (MS.compare_verdict_files, MS.COMPARE_VERDICT_FILES_SQL),
    "train_test_split": (FE.train_test_split, FE.TRAIN_TEST_SPLIT_SQL),
    "incoming_current_files": (ST.incoming_current_files, ST.INCOMING_CURRENT_FILES_SQL),
}


@pytest.mark.parametrize("folder_name", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    query, sql = CASES[name]
    ok, msg = compare(query(spark, folder), duck(folder), sql)
    assert ok, f"{name} on {folder_name}: {msg}"
