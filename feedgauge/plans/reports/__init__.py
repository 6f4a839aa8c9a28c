"""Jobs that publish messages and charts."""
