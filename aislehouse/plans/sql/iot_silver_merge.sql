SELECT * FROM iot_silver
