"""Transform raw rows from landed workbooks into canonical item records."""
