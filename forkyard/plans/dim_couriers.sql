SELECT courier_key, courier_id, courier_name, active_from, active_to FROM cv
