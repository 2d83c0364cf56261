"""Generic DataFrame operators that are independent of price books and resistant to key skew."""
