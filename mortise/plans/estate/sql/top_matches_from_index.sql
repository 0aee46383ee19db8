{{batch_text_search}}
