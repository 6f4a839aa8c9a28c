SELECT date, $display_names[type] AS type, value FROM $messenger_bars
