SELECT delivery_id, row_no, fate AS reason, cells.service_date FROM lines WHERE fate <> 'kept'
