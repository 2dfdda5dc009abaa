SELECT * FROM filed_summaries
