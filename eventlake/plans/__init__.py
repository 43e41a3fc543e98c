"""Jobs that read and write the stored event table, the cursor log and the quarantine."""
