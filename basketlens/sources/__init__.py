"""Readers and writers: landed batches, message topics, workbooks and the model store."""
