-- Six fields of the typed feedback documents.
SELECT user_pseudo_id, test_version, comment_text, star_rating, time_to_convert_seconds, tags FROM feedback_documents
