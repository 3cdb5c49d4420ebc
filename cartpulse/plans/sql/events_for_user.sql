SELECT * FROM log WHERE email = 'showroom.kiosk@velmora.example'
